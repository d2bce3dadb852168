"""A corpus pipeline: from raw documents to token ids, in five stages.

Each stage is a function of (spark, docs, tables_dir) and returns a DataFrame.
`run` writes every stage's result as a Parquet table in the session's shared
folder and reads it again for the next stage, so a lost executor costs a stage
at most and no plan spans two stages.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hinterland.llm.bpe import encode_texts
from hinterland.llm.exact_dedup import drop_exact_duplicates
from hinterland.llm.jobs import WORD_TOKENIZER
from hinterland.llm.mixing import take_mix
from hinterland.llm.near_dedup import drop_near_duplicates
from hinterland.llm.toxicity import toxicity_score, train_toxicity
from hinterland.sources.shared_state import state_root
from hinterland.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not, by a model trained on the labelled ones."""
    model = train_toxicity(docs, read_table(spark, tables_dir, "labels"))
    return docs.where(toxicity_score(docs, model) < 0.5)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts, the one with the largest id."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group linked by similar sets of five-word shingles."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take the documents of every source up to its word target; a document taken twice comes twice."""
    return take_mix(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document: doc_id, source, token_ids, n_tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)
    encoded = encode_texts(docs, tokenizer, carry=("source",))
    return encoded.withColumn("n_tokens", F.floor(F.octet_length("token_ids") / 4))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("mixing", mix),
    ("bpe encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the last one's result."""
    folder = f"{state_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
