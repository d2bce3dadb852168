"""BPE encoding and decoding with a shared lexicon of the corpus's frequent words.

The words that occur most often in the whole corpus are merged once and compiled
into a memory-mapped lexicon (see `lexicon`). Tasks look words up there; the
merges run only for words it does not hold. A word here is what stands between
ASCII blanks: this tokenizer family drops white space and never merges across
it, so a text's ids are its words' ids in a row.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hinterland.llm.lexicon import Lexicon, compile_lexicon
from hinterland.llm.shared import ship_file, stored

BLANKS = r"[\x20\x09-\x0D]+"
LEXICON_WORDS = 200_000
#: Longer words are merged where they occur and not remembered.
MAX_WORD_BYTES = 64
REMEMBERED_WORDS = 200_000
ROWS_AT_ONCE = 256


class WordEncoder:
    """Encodes and decodes texts as the tokenizer does, without adding special tokens."""

    def __init__(self, tokenizer: Tokenizer, lexicon: Lexicon):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.tokenizer = tokenizer
        self.lexicon = lexicon
        self.remembered: dict[bytes, bytes] = {}
        self.frequent: dict[bytes, bytes] = {}
        size = tokenizer.get_vocab_size(with_added_tokens=True)
        self.tokens = [tokenizer.id_to_token(i) for i in range(size)]

    def encode(self, text: str | None) -> bytes:
        """The token ids as little-endian unsigned 32-bit integers; none for NULL or blank text."""
        known = self.remembered
        words = (text or "").encode().split()
        found = [known.get(w) for w in words]
        if None in found:
            found = [self._ids(w) if ids is None else ids for w, ids in zip(words, found)]
        return b"".join(found)

    def decode(self, ids: bytes) -> str:
        return " ".join(map(self.tokens.__getitem__, array("I", ids)))

    def _ids(self, word: bytes) -> bytes:
        ids = self.remembered.get(word)
        if ids is None:
            ids = self.lexicon.find(word) if len(word) <= MAX_WORD_BYTES else None
            if ids is None:
                ids = array("I", merge_word(self.tokenizer, word)).tobytes()
            else:
                self.frequent[word] = ids
            if len(word) <= MAX_WORD_BYTES:
                # Rare words are forgotten when they are too many; the lexicon's words stay.
                if len(self.remembered) >= REMEMBERED_WORDS + len(self.frequent):
                    self.remembered.clear()
                    self.remembered.update(self.frequent)
                self.remembered[word] = ids
        return ids


def merge_word(tokenizer: Tokenizer, word: bytes) -> list[int]:
    """The word's token ids by the tokenizer's merges."""
    return tokenizer.encode(word.decode(), add_special_tokens=False).ids


def frequent_words(docs: DataFrame, most: int = LEXICON_WORDS) -> list[bytes]:
    """The words that occur most often in all texts, `most` of them, repeated ones only."""
    words = docs.select(F.explode(F.split("text", BLANKS)).alias("word"))
    counted = words.groupBy("word").count().where("count > 1 AND word != ''")
    short = counted.where(F.octet_length("word") <= MAX_WORD_BYTES)
    # Written first, so that the driver gets these words only and not each task's own selection.
    chosen = stored(short.orderBy(F.desc("count"), "word").limit(most).select("word"))
    return [r["word"].encode() for r in chosen.collect()]


def encode_texts(
    docs: DataFrame, tokenizer_file: str, carry: tuple[str, ...] = (), decoded: bool = False, token_bytes: int = 4
) -> DataFrame:
    """Token ids of every whole text.

    `docs` needs doc_id and text. Returns one row per input row: doc_id, the
    columns named in `carry`, token_ids (little-endian unsigned integers of
    `token_bytes` bytes, 2 or 4) and, with `decoded`, the text that these ids decode
    to. Two bytes are refused for a vocabulary that needs the number 65535 or more.
    NULL and blank texts have no ids. Repeated rows are encoded each; other columns are not read.
    """
    spark = docs.sparkSession
    tokenizer = Tokenizer.from_file(tokenizer_file)
    if token_bytes == 2 and max(tokenizer.get_vocab(with_added_tokens=True).values()) >= 0xFFFF:
        raise ValueError("the vocabulary is too large for two-byte ids")
    entries = [(w, merge_word(tokenizer, w)) for w in frequent_words(docs)]
    lexicon_name = ship_file(spark, "lexicon", compile_lexicon(entries))
    with open(tokenizer_file, "rb") as file:
        tokenizer_name = ship_file(spark, "tokenizer.json", file.read())

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = WordEncoder(
            Tokenizer.from_file(SparkFiles.get(tokenizer_name)), Lexicon(SparkFiles.get(lexicon_name))
        )
        for batch in batches:
            for start in range(0, len(batch), ROWS_AT_ONCE):
                rows = batch.iloc[start : start + ROWS_AT_ONCE]
                ids = [encoder.encode(t) for t in rows["text"]]
                out = rows.drop(columns="text").assign(token_ids=ids)
                if token_bytes == 2:
                    out["token_ids"] = [np.frombuffer(i, "<u4").astype("<u2").tobytes() for i in ids]
                yield out.assign(decoded=[encoder.decode(i) for i in ids]) if decoded else out

    kept = docs.select("doc_id", *carry, "text")
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema if f.name != "text"]
    columns = [*fields, "token_ids binary", *(["decoded string"] if decoded else [])]
    return kept.mapInPandas(encode, ", ".join(columns))
