"""Text operators on small hand-made rows; all texts are invented for the tests."""

import os
import re

import numpy as np
import pytest
from tokenizers import Tokenizer

from hinterland.llm import neighbours
from hinterland.llm.bpe import encode_texts
from hinterland.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from hinterland.llm.lexicon import Lexicon, compile_lexicon
from hinterland.llm.licenses import NoticeFinder, TEMPLATES
from hinterland.llm.mixing import mix_sources, take_mix
from hinterland.llm.near_dedup import near_duplicates
from hinterland.llm.neighbours import CentroidGraph, nearest_neighbours
from hinterland.llm.quotes import link_quotes
from hinterland.llm.token_files import document_lengths
from hinterland.llm.toxicity import Scorer, fit

DOCS = "doc_id long, text string, source string, group_size string"


def _docs(spark, texts, source="a"):
    return spark.createDataFrame([(i, t, source, "x") for i, t in enumerate(texts)], DOCS)


def test_equal_texts_keep_the_largest_id(spark):
    texts = ["same", None, "", "same", "sama", "x" * 200_000, "x" * 200_000 + "y"]
    rows = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_duplicates(_docs(spark, texts)).collect()}
    assert rows[0] == (3, 2, False) and rows[3] == (3, 2, True)
    assert rows[1] == (2, 2, False) and rows[2] == (2, 2, True)
    assert all(rows[i] == (i, 1, True) for i in (4, 5, 6))
    assert exact_duplicates(_docs(spark, texts).limit(0)).count() == 0


def test_copies_are_dropped_by_row_where_ids_are_missing_or_repeat(spark):
    rows = [(None, "copied"), (None, "unique"), (None, None), (1, "copied"), (1, "other"), (2, "copied"), (2, "more")]
    docs = spark.createDataFrame([(i, t, "a", "x") for i, t in rows], DOCS)
    left = drop_exact_duplicates(docs)
    assert left.columns == docs.columns
    assert {(r.doc_id, r.text) for r in left.collect()} == {
        (None, "unique"), (None, None), (1, "other"), (2, "copied"), (2, "more")}


def test_mix_meets_its_targets_and_repeats_itself(spark):
    rows = [(i, "w " * (i % 7), s, "x") for i, s in enumerate("aab" * 40)] + [(500, None, None, None)]
    docs = spark.createDataFrame(rows, DOCS)
    mixed = mix_sources(docs).collect()
    assert len(mixed) == len(rows)
    for source in ("a", "b"):
        own = [r for r in mixed if r.source == source]
        assert abs(sum(r.copies * r["size"] for r in own) - own[0].target) <= 3
    assert all(0 <= r.copies <= 2 for r in mixed)
    taken = take_mix(docs)
    assert taken.columns == docs.columns
    assert taken.count() == sum(r.copies for r in mixed)


def test_no_text_is_taken_more_often_than_the_most_epochs(spark):
    # The small source can't fill its share, so all of it is taken twice.
    rows = [(1, "one two", "a", None), (2, "", "a", None), (3, None, "a", None)]
    rows += [(i, "w " * 50, "b", None) for i in range(4, 40)]
    taken = take_mix(spark.createDataFrame(rows, DOCS)).where("source = 'a'").groupBy("doc_id").count()
    assert {r.doc_id: r["count"] for r in taken.collect()} == {1: 2, 2: 2, 3: 2}
    assert take_mix(spark.createDataFrame([], DOCS)).count() == 0


def test_lexicon_finds_its_words_and_no_others(tmp_path):
    entries = {b"ends": [1, 2], b"end": [3], b"bends": [4], b"b": [], b"\xc3\xa9nd": [70_000]}
    path = tmp_path / "lexicon"
    path.write_bytes(compile_lexicon(entries.items()))
    lexicon = Lexicon(str(path))
    for word, ids in entries.items():
        assert np.frombuffer(lexicon.find(word), np.uint32).tolist() == ids
    assert [lexicon.find(w) for w in (b"", b"en", b"endss", b"z", b"bend")] == [None] * 5


def test_tokens_equal_the_tokenizers_own(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    own = Tokenizer.from_file(path)
    texts = ["Hello, it's HELLO hello", None, " \n", "a<|endoftext|>b", "ΌΣΟΣ é é x", "z" * 3000]
    for row in encode_texts(_docs(spark, texts), path, decoded=True).collect():
        ids = own.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.token_ids, np.uint32).tolist() == ids
        assert row.decoded == own.decode(ids, skip_special_tokens=False)


def test_encoding_again_ships_no_further_files(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = _docs(spark, ["some words some words", "more"])
    first = sorted(encode_texts(docs, path).collect())
    files = set(spark.sparkContext.listFiles)
    assert sorted(encode_texts(docs, path).collect()) == first
    assert set(spark.sparkContext.listFiles) == files
    assert encode_texts(docs.limit(0), path).count() == 0


def test_near_duplicates_equal_brute_force(spark):
    random = np.random.default_rng(3)
    base = [f"w{i}" for i in range(60)]
    texts = [None, "", "one", "ONE", "one two"]
    for _ in range(60):
        words = list(base)
        for place in random.integers(0, 60, random.integers(0, 8)):
            words[place] = f"v{random.integers(1000)}"
        texts.append(" ".join(words))
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[i : i + 2]) for i in range(max(1, len(words) - 1))} if words else set())
    name = list(range(len(texts)))
    for _ in texts:
        for a, left in enumerate(sets):
            for b, right in enumerate(sets):
                if left and right and 100 * len(left & right) >= 80 * len(left | right):
                    name[a] = name[b] = min(name[a], name[b])
    rows = near_duplicates(_docs(spark, texts), width=2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {
        i: (len(s), name[i]) for i, s in enumerate(sets)
    }


def test_neighbours_skip_unusable_vectors_and_break_ties_by_id(spark):
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [1.0, 0.0]), (4, [0.0, 2.0]), (5, None), (6, [0.0, 0.0]),
            (7, [float("nan"), 1.0]), (8, [None, 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = nearest_neighbours(vectors, vectors.where("vec_id IN (2, 5)")).orderBy("rank").collect()
    assert [(r.query_id, r.rank, r.vec_id, r.score) for r in found] == [
        (2, 1, 1, 0.0), (2, 2, 3, 0.0), (2, 3, 4, 5**0.5)]


def test_neighbours_of_a_list_read_in_blocks_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 7)
    points = np.random.default_rng(4).integers(1, 9, (60, 3)).astype(float)
    vectors = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    found = nearest_neighbours(vectors, vectors.where("vec_id < 20"), k=4).collect()
    assert len(found) == 80
    for query in range(20):
        distance = np.sqrt(((points - points[query]) ** 2).sum(axis=1))
        want = [i for i in np.lexsort((np.arange(60), distance)) if i != query][:4]
        assert [r.vec_id for r in sorted(found, key=lambda r: r.rank) if r.query_id == query] == want


def test_neighbours_are_found_however_many_lists_there_are(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LIST_SIZE", 10)
    points = np.random.default_rng(6).normal(size=(8000, 24))
    vectors = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    found = {(r.query_id, r.vec_id) for r in nearest_neighbours(vectors, vectors.where("vec_id < 100")).collect()}
    hits = 0
    for query in range(100):
        distance = ((points - points[query]) ** 2).sum(axis=1)
        hits += sum((query, i) in found for i in np.argsort(distance)[1:11])
    assert hits >= 900


def test_quotes_lead_back_to_their_writers(spark):
    texts = ["First question?", "An answer.\n\n> first   QUESTION?", "More.\n> An answer.\n>> First question?", None, "Alone"]
    messages = spark.createDataFrame(list(enumerate(texts)), "message_id long, text string")
    rows = {r.message_id: r for r in link_quotes(messages).collect()}
    assert [rows[i].reply_to for i in range(5)] == [None, 0, 1, None, None]
    assert [rows[i].conversation_id for i in range(5)] == [0, 0, 0, 3, 4]
    assert [rows[i].text for i in range(3)] == ["First question?", "An answer.", "More."]


def test_replies_between_quoted_lines_find_their_message(spark):
    # Messages made up for the test.
    texts = ["Where is it?\nWho has the key?\n\nAnd when do\nwe leave?", "> who has the key?\nI do.", "> And when do we leave?\nAt six."]
    messages = spark.createDataFrame(list(enumerate(texts)), "message_id long, text string")
    assert {r.message_id: r.reply_to for r in link_quotes(messages).collect()} == {0: None, 1: 0, 2: 0}


def test_deeper_quotes_tell_writers_of_a_common_text_apart(spark):
    # Messages made up for the test.
    texts = ["Tea is ready.", "The bus is late.", "Thanks.\n> Tea is ready.", "Thanks.\n> The bus is late.",
             "Any time.\n> Thanks.\n>> The bus is late.", "Sure.\n> Thanks.\n>> Tea is ready.", "Whose?\n> Thanks."]
    messages = spark.createDataFrame(list(enumerate(texts)), "message_id long, text string")
    rows = {r.message_id: (r.reply_to, r.conversation_id) for r in link_quotes(messages).collect()}
    assert rows == {0: (None, 0), 1: (None, 1), 2: (0, 0), 3: (1, 1), 4: (3, 1), 5: (2, 0), 6: (None, 6)}


@pytest.mark.parametrize("block", [1, 2, 3, 100])
def test_documents_cross_token_blocks(spark, tmp_path, block):
    ids = np.array([5, 6, 9, 9, 7, 7, 7, 7, 9, 8], "<u4")
    (tmp_path / "tokens").write_bytes(ids.tobytes())
    found = document_lengths(spark, f"file://{tmp_path}", 9, block_tokens=block).orderBy("document").collect()
    assert [(r.document, r.start, r.n_tokens) for r in found] == [(0, 0, 2), (1, 3, 0), (2, 4, 4), (3, 9, 1)]


def test_the_centroid_graph_finds_the_nearest_without_comparing_all():
    random = np.random.default_rng(1)
    centroids, vectors = random.normal(size=(3000, 8)), random.normal(size=(60, 8))
    graph, compared = CentroidGraph(centroids), []
    distances = graph._distances
    graph._distances = lambda v, ids: compared.append(ids.size) or distances(v, ids)
    found, distance = graph.search(vectors, 4)
    every = np.sqrt(((vectors[:, None] - centroids) ** 2).sum(axis=2))
    assert np.mean([len({*f} & {*e}) / 4 for f, e in zip(found, np.argsort(every, axis=1)[:, :4])]) > 0.9
    assert np.allclose(distance, np.take_along_axis(every, found, axis=1))
    assert sum(compared) < every.size / 4
    one = CentroidGraph(centroids[:1]).search(vectors, 4)
    assert one[0].shape == (60, 1) and np.isfinite(one[1]).all()


def test_token_files_of_a_folder(spark, tmp_path):
    def write(name, *ids):
        (tmp_path / name).write_bytes(np.array(ids, "<u2").tobytes())

    write("a", 1, 2, 65535, 65535, 3)
    write("b")
    write("c", 65535)
    rows = document_lengths(spark, f"file://{tmp_path}", 65535, token_bytes=2, block_tokens=2).collect()
    found = sorted((r.file[-1], r.document, r.start, r.n_tokens) for r in rows)
    assert found == [("a", 0, 0, 2), ("a", 1, 3, 0), ("a", 2, 4, 1), ("c", 0, 0, 0)]
    (tmp_path / "d").write_bytes(b"abc")
    with pytest.raises(Exception, match="ends within a token"):
        document_lengths(spark, f"file://{tmp_path}", 65535, token_bytes=2)


def test_notices_need_the_right_version():
    finder = NoticeFinder(TEMPLATES)
    assert finder.find("licensed under the apache license, version 2.0")[0] == "Apache-2.0"
    assert finder.find("Licensed under the Apache License, Version 7.3.") is None
    assert finder.find("A licence to kill time.") is None


def test_notices_are_found_in_full_texts_headings_and_wrapped_lines():
    finder = NoticeFinder(TEMPLATES)

    def names(text):
        return [notice[1] for notice in finder.notices(text)]

    for name, wordings in TEMPLATES.items():
        for wording in wordings:
            assert names(f"Some words.\n\n{wording}\n\nMore words.") == [name], wording
    assert names("MIT License\n\nCopyright (c) 2020 A. Writer") == ["MIT"]
    assert names("// SPDX-License-Identifier: MIT") == ["MIT"]
    assert names("# Licensed under the Apache License,\n# Version 2.0") == ["Apache-2.0"]
    assert names("Released under the MIT License. Docs: licensed under CC BY 4.0.") == ["MIT", "CC-BY-4.0"]


def test_toxic_words_are_learned():
    clean = [f"the weather in town {i} is mild and the road is open" for i in range(40)]
    rude = [f"{t} you horrible blockhead" for t in clean[:20]]
    model = fit(clean + rude, np.array([0] * 40 + [1] * 20), 0.3)
    score = Scorer(model)
    assert score("what a BLOCKHEAD you are, horrible blockhead") > 0.5
    assert max(score(""), score(None), score("the road is open")) < 0.5
    assert fit([], np.zeros(0), 0.0).bias < -10
