"""Benchmark passages in documents against a search of every place; all texts are invented for the tests."""

import re
import string

from hinterland.llm.decontaminate import contaminated_documents

DOCS = "doc_id long, text string, item_id string, window string"
ITEMS = "item_id long, text string, key string"

TEN = "one two three four five six seven eight nine ten"


def _words(text):
    fold = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(fold))


def _plain(docs, items, length=10):
    windows = {}
    for item, text, _ in items:
        words = _words(text)
        for i in range(max(len(words) - length + 1, 1) if words else 0):
            windows.setdefault(tuple(words[i : i + length]), set()).add(item)
    found = []
    for doc, text, *_ in docs:
        words, hit, ids = _words(text), set(), set()
        for window, owners in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i : i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    ids |= owners
        ids = sorted(str(i) for i in ids if i is not None)
        found.append((doc, len(words), len(hit), len(ids), ",".join(ids), bool(hit)))
    return sorted(found, key=repr)


def _got(spark, docs, items):
    df = contaminated_documents(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS))
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_hits_equal_a_search_of_every_place(spark):
    items = [
        (1, f"{TEN} eleven twelve", ""),
        (20, TEN.upper(), ""),
        (3, "Übung macht", ""),
        (4, "lonely", ""),
        (5, "a b c", ""),
        (5, "d e f g", ""),
        (6, None, ""),
        (7, " .,;", ""),
        (None, "no id here at all", ""),
        (8, "the the the the the the the the the the the", ""),
    ]
    texts = [
        f"x {TEN}, ELEVEN; twelve y",
        TEN.replace(" ", "\n"),
        TEN.replace("ten", "tenth"),
        "übung macht",
        "Übung macht. Lonely a-b-c a b d e f g",
        "a b c b c a b c",
        "see no id here at all",
        "the " * 5000,
        "the " * 9,
        None,
        "",
        "--",
        " ".join([TEN] * 3),
    ]
    docs = [(i, t, "clash", "clash") for i, t in enumerate(texts)]
    # Ids that are missing or repeat, with equal and with different texts.
    docs += [(None, texts[0], "", ""), (None, "clean", "", ""), (0, "lonely", "", ""), (0, texts[0], "", "")]
    got = _got(spark, docs, items)
    assert got == _plain(docs, items)
    assert {r[0] for r in got if r[5]} == {0, 1, 4, 5, 6, 7, 12, None}


def test_empty_tables(spark):
    docs = [(1, TEN, "", "")]
    assert _got(spark, docs, []) == [(1, 10, 0, 0, "", False)]
    assert _got(spark, docs, [(1, None, "")]) == [(1, 10, 0, 0, "", False)]
    assert _got(spark, [], [(1, TEN, "")]) == []
