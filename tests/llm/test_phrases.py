"""Phrase counts and collocations against plain counting; all texts are invented for the tests."""

import re
import string
from collections import Counter

import numpy as np

from hinterland.llm import phrase_filter as Q
from hinterland.llm import phrases
from hinterland.llm.phrases import collocations

ROWS = "text string, lang string, rank string, n string"


def _plain(rows, least, covered=80, top=2000):
    """Collocations by counting every phrase in a dictionary."""
    fold = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    languages = {}
    for text, lang, *_ in rows:
        counts, total = languages.setdefault(lang or "und", (Counter(), [0]))
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(fold)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[0] += len(words)
            counts.update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    found = []
    for lang, (counts, (total,)) in languages.items():
        frequent = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        inner = {
            p[i : i + k]
            for p, a in frequent.items()
            for k in range(2, len(p))
            for i in range(len(p) - k + 1)
            if 100 * a >= covered * counts[p[i : i + k]]
        }
        scored = []
        for p, a in frequent.items():
            if p not in inner:
                score, k = min((2_000_000 * a // (counts[p[:k]] + counts[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, total, -score))
    return sorted(found)


def _got(df):
    return sorted(tuple(r) for r in df.collect())


def _rows():
    rng = np.random.default_rng(5)
    words = np.array(["New", "york", "of", "the", "é", "ÉA", "a b", "x", "a.b", "rare-one"])
    texts = [" ".join(words[rng.integers(0, len(words), 40)]) for _ in range(60)]
    texts += ["new York\tCity, new york City. NEW YORK city"] * 12 + ["", None, " \t ", "...", "x " * 3000]
    return [(t, ["en", "de", None][i % 3], "clash", "clash") for i, t in enumerate(texts)]


def test_collocations_equal_plain_counting(spark, monkeypatch):
    rows = _rows()
    docs = spark.createDataFrame(rows, ROWS).repartition(5)
    want = _plain(rows, 8)
    assert len(want) > 30
    assert _got(collocations(docs, least=8)) == want
    # Small limits: tasks hand filters on early, blocks end inside texts, filters merge in many parts.
    monkeypatch.setattr(phrases, "FILTER_ENTRIES", 50)
    monkeypatch.setattr(phrases, "BLOCK_BYTES", 64)
    monkeypatch.setattr(phrases, "WORDS_PER_PART", 200)
    assert _got(collocations(docs, least=8)) == want
    assert _got(collocations(docs, least=8, top=5)) == _plain(rows, 8, top=5)


def test_no_texts_give_no_collocations(spark):
    assert collocations(spark.createDataFrame([], ROWS)).count() == 0
    assert collocations(spark.createDataFrame([(None, None, "", "")], ROWS)).count() == 0


def test_filters_keep_every_phrase_and_merge():
    rng = np.random.default_rng(1)
    for length in (1, 3):
        ids = rng.integers(0, 5, (4000, length)).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        assert (Q.restore(Q.permute(ids)) == ids).all()
        halves = [Q.count_phrases(Q.permute(half)) for half in (ids[:1500], ids[1500:])]
        for bits in (0, 3):
            parts = {}
            for half in halves:
                for part, own in Q.split(half, bits):
                    parts.setdefault(part, []).append(Q.unpack(Q.pack(own, part, bits)))
            merged = [Q.merge(filters) for filters in parts.values()]
            got = {tuple(p): n for mixed, counts in merged for p, n in zip(Q.restore(mixed).tolist(), counts.tolist())}
            assert got == Counter(map(tuple, ids.tolist()))


def test_phrases_with_one_mixture_stay_apart():
    mixed = np.array([[7, 1], [7, 2], [7, 1], [7, 2], [3, 9]], np.uint64)
    found, counts = Q.count_phrases(mixed)
    assert found.tolist() == [[3, 9], [7, 1], [7, 2]]
    assert counts.tolist() == [1, 2, 2]


def test_words_that_share_a_number_are_numbered_anew(spark, monkeypatch):
    rows = [("alpha beta gamma", "en", "", "")] * 9
    read = phrases.WordNumbers.read

    def clashing(self, raw):
        ids, *rest = read(self, raw)
        # The first numbering gives all words one number.
        return (ids * np.uint64(0) if self.base == phrases.WordNumbers(0).base else ids), *rest

    monkeypatch.setattr(phrases.WordNumbers, "read", clashing)
    assert _got(collocations(spark.createDataFrame(rows, ROWS), least=5)) == _plain(rows, 5)
