"""Ready-made jobs over a folder of corpus tables (documents, embeddings, conversations).

Every function takes a SparkSession and the folder that holds one Parquet
dataset per table, works on the whole table and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hinterland.llm.bpe import encode_texts
from hinterland.llm.decontaminate import contaminated_documents
from hinterland.llm.exact_dedup import exact_duplicates
from hinterland.llm.licenses import license_notices
from hinterland.llm.mixing import mix_sources
from hinterland.llm.near_dedup import near_duplicates
from hinterland.llm.neighbours import nearest_neighbours
from hinterland.llm.phrases import collocations
from hinterland.llm.repeated_passages import cut_repeated_passages
from hinterland.llm.toxicity import toxicity_score, train_toxicity
from hinterland.llm.whitening import whiten
from hinterland.sources.tables import read_table

WORD_TOKENIZER = "word_bpe_49k.json"


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document: how much of it repeats elsewhere, and a digest of the rest."""
    cut = cut_repeated_passages(read_table(spark, tables_dir, "documents"))
    removed = F.col("n_bytes") - F.octet_length("kept")
    return cut.select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document: the row that stays of its group of equal texts, and the text's SHA-256."""
    docs = read_table(spark, tables_dir, "documents")
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    return exact_duplicates(docs, carry={"text_sha256": digest})


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document: how many of its words the mix of sources takes, repeats counted."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    return mix_sources(docs).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("copies") * F.col("size")).alias("taken"),
        "source",
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document: its toxicity score and verdict. One row in five is held out of training."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, tables_dir, "labels").where(~held_out)
    model = train_toxicity(docs, labels)
    return docs.select(
        "doc_id", held_out.alias("held_out"), toxicity_score(docs, model).alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def token_digests(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """For every document: its number of BPE tokens, and digests of the ids and of the text they decode to."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = read_table(spark, tables_dir, "documents")
    encoded = encode_texts(docs, os.path.join(folder, WORD_TOKENIZER), decoded=True)
    return encoded.select(
        "doc_id",
        F.floor(F.octet_length("token_ids") / 4).alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document: its group of texts linked by similar sets of word pairs."""
    docs = read_table(spark, tables_dir, "documents")
    return near_duplicates(docs, width=2)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence notice in the documents, with the words that differ from its template."""
    return license_notices(read_table(spark, tables_dir, "documents"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two to four words in each language of the documents."""
    return collocations(read_table(spark, tables_dir, "documents"))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document: how many of its words stand in passages of benchmark items, and in which items."""
    docs, items = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    return contaminated_documents(docs, items).select(
        "doc_id", "n_words", "n_hit", "n_items", F.sha2("items", 256).alias("items_sha256"), "contaminated"
    )


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 32 leading whitened components of every embedding."""
    return whiten(read_table(spark, tables_dir, "embeddings"))
