"""Repeated passages against brute force; all texts are invented for the tests."""

import random
from collections import Counter

import pytest

from hinterland.llm import repeated_passages
from hinterland.llm.repeated_passages import WINDOW, cut_repeated_passages
from hinterland.llm.suffix_sort import suffix_array


def test_suffixes_are_in_order():
    rng = random.Random(1)
    for _ in range(2000):
        text = [rng.randint(1, rng.randint(1, 4)) for _ in range(rng.randint(0, 30))] + [0]
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])
    assert suffix_array([]) == []


def _expected(texts):
    """Per text: its removed runs and the bytes left."""
    bodies = [(t or "").encode() for t in texts]
    seen = Counter(b[i : i + WINDOW] for b in bodies for i in range(len(b) - WINDOW + 1))
    result = []
    for body in bodies:
        gone = bytearray(len(body))
        for i in range(len(body) - WINDOW + 1):
            if seen[body[i : i + WINDOW]] > 1:
                gone[i : i + WINDOW] = b"\1" * WINDOW
        edges = [i for i in range(len(body) + 1) if (gone[i - 1] if i else 0) != (gone[i] if i < len(body) else 0)]
        kept = bytes(b for b, g in zip(body, gone) if not g)
        result.append((len(body), list(zip(edges[::2], edges[1::2])), kept))
    return result


def _texts():
    rng = random.Random(5)
    letters = "abcdefgh é"
    prose = lambda n: "".join(rng.choice(letters) for _ in range(n))
    passage = prose(600)
    texts = [None, "", "short", "a" * 700, "ab" * 300, "x" * WINDOW, prose(900), passage, passage]
    for _ in range(40):
        start = rng.randrange(400)
        changed = list(passage[start : start + rng.randint(150, 500)])
        if rng.random() < 0.7:
            changed[rng.randrange(len(changed))] = "#"
        texts.append(prose(rng.randrange(300)) + "".join(changed) + prose(rng.randrange(300)))
    return texts


@pytest.mark.parametrize("limit", [500, 3])
def test_cuts_equal_brute_force(spark, monkeypatch, limit):
    monkeypatch.setattr(repeated_passages, "GROUP_LIMIT", limit)
    texts = _texts()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, start string, n int")
    rows = {r.doc_id: (r.n_bytes, [tuple(s) for s in r.spans], bytes(r.kept)) for r in cut_repeated_passages(docs).collect()}
    assert rows == dict(enumerate(_expected(texts)))


def test_texts_longer_than_a_piece(spark):
    rng = random.Random(8)
    text = "".join(rng.choices("abcdefgh ", k=2 * repeated_passages.PIECE + 5000))
    at = repeated_passages.PIECE - 300
    texts = [text, "start " + text[at : at + 900] + " end", text[-WINDOW:]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: (r.n_bytes, [tuple(s) for s in r.spans], bytes(r.kept)) for r in cut_repeated_passages(docs).collect()}
    assert rows == dict(enumerate(_expected(texts)))


def test_repeated_rows_and_missing_ids(spark):
    text = "".join(random.Random(2).choices("abcdef", k=300))
    other = text[::-1]
    docs = spark.createDataFrame([(1, text), (1, text), (None, other), (2, "tail")], "doc_id long, text string")
    rows = sorted((r.doc_id or 0, len(r.kept)) for r in cut_repeated_passages(docs).collect())
    assert rows == [(0, 300), (1, 0), (1, 0), (2, 4)]
    assert cut_repeated_passages(docs.limit(0)).count() == 0
