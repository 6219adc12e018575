"""Operators on pairs and passages of documents against brute-force versions."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tabforest.llm.graph import components
from tabforest.llm.jaccard import fewest_matches, near_duplicates, one_of_each
from tabforest.llm.leaks import drop_leaks, find_leaks
from tabforest.llm.repeats import remove_repeats
from tabforest.llm.text import UNSPACED, shingles, windows, words_of
from tests.llm.conftest import prose


def edited(text: str, seed: int, edits: int) -> str:
    words, pick = text.split(" "), random.Random(seed)
    for at in pick.sample(range(len(words)), edits):
        words[at] = f"edit{seed}{at}"
    return " ".join(words)


def grams(text: str | None, n: int = 5) -> set:
    words = re.findall(r"[0-9a-z\u0080-\U0010ffff]+", (text or "").lower())
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def test_word_hashes_tell_words_and_windows_apart():
    texts = ["ab ab\tabc", "", "ab", "a" * 8 + " " + "a" * 9 + " " + "a" * 99 + " " + "a" * 99, "ab ab abc"]
    words = words_of(pa.array(texts), UNSPACED)
    every = [word for text in texts for word in text.split()]
    assert len({*zip(every, words.hashes.tolist(), strict=True)}) == len({*every}) == len({*words.hashes.tolist()})
    assert np.diff(words.first).tolist() == [len(t.split()) for t in texts]
    assert windows(words.hashes[:3], 3) == windows(words.hashes[-3:], 3)
    assert np.diff(shingles(words, 2)[1]).tolist() == [2, 0, 1, 3, 2]


def test_components_of_a_path_and_a_star(spark):
    edges = [(k, k + 1) for k in range(1, 40)] + [(100, k) for k in range(101, 160)] + [(7, 7), (None, 3)]
    found = components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()
    assert {tuple(row) for row in found} == {(k, 1) for k in range(1, 41)} | {(k, 100) for k in range(100, 160)}


def test_near_duplicates_equal_all_pairs(spark):
    texts = [prose(k, 120) for k in range(12)]
    for k in range(6):
        texts += [edited(texts[k], n, n % 7) for n in range(8)]
    texts += [None, "", "...", "one two", "One, two!", texts[0]]
    found = {r["doc_id"]: r for r in near_duplicates(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).collect()}
    sets = [grams(text) for text in texts]
    links, root = Counter(), list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and sets[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                links.update((a, b))
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    assert {k: (r["class_id"], r["links"]) for k, r in found.items()} == {k: (root[k], links[k]) for k in range(len(texts))}
    kept = one_of_each(spark.createDataFrame([*enumerate(texts), (0, texts[0])], "doc_id long, text string"))
    assert sorted(r[0] for r in kept.collect()) == sorted({*root})


@pytest.mark.parametrize(("limit", "value"), [("BLOCK", 10), ("BLOCK_BYTES", 9000), ("BLOCK_BYTES", 1)])
def test_large_groups_meet_in_blocks(spark, monkeypatch, limit, value):
    monkeypatch.setattr(f"tabforest.llm.jaccard.{limit}", value)
    texts = [edited(prose(1, 200), n, 2) for n in range(45)]
    found = near_duplicates(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).collect()
    sets = [grams(text) for text in texts]
    for row in found:
        own = sets[row["doc_id"]]
        assert row["class_id"] == 0
        assert row["links"] == sum(len(own & s) >= 0.8 * len(own | s) for s in sets) - 1


def test_thresholds_that_the_bands_cannot_serve(spark):
    with pytest.raises(ValueError, match="below 0.6"):
        near_duplicates(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), threshold=0.5)


def test_pruning_bound():
    assert fewest_matches(25, 0.8, 1e-4) < 20 and fewest_matches(150, 0.8, 1e-4) > 90
    assert fewest_matches(10, 0.8, 0) == 0


def test_repeats_equal_all_windows(spark):
    shared, short = prose(50, 40), prose(51, 34)
    texts = [prose(k, 90) + f" {shared if k % 2 else short} " + prose(k + 100, 30) for k in range(9)]
    texts += [prose(60, 50) + " " + prose(60, 50), None, "", " \n ", prose(61, 35), prose(61, 35), prose(62, 34), prose(62, 34)]
    found = {r["doc_id"]: tuple(r)[1:] for r in remove_repeats(
        spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).collect()}
    split = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts]
    counts = Counter(tuple(w[k:k + 35]) for w in split for k in range(len(w) - 34))
    for number, words in enumerate(split):
        gone = {k + j for k in range(len(words) - 34) if counts[tuple(words[k:k + 35])] > 1 for j in range(35)}
        kept = " ".join(word for k, word in enumerate(words) if k not in gone)
        assert found[number] == (len(words), len(gone), kept)


def test_leaks_equal_containment(spark):
    items = [(k, prose(200 + k, 12 + 7 * k)) for k in range(9)] + [(20, None), (21, ""), (22, "..."), (0, prose(200, 12))]
    docs = [(k, prose(k, 70) + (f" {items[k % 9][1]} ".upper() if k % 3 else " ") + prose(k + 40, 70)) for k in range(30)]
    docs += [(90, None), (91, ""), (92, items[3][1][:len(items[3][1]) // 2])]
    docs, items = (spark.createDataFrame(rows, f"{name} long, text string") for rows, name in ((docs, "doc_id"), (items, "item_id")))
    expected = {(k, k % 9) for k in range(30) if k % 3}
    assert {(r["doc_id"], r["item_id"]) for r in find_leaks(docs, items).collect()} == expected
    clean = {r["doc_id"] for r in drop_leaks(docs, items).collect()}
    assert clean == {k for k in range(30) if not k % 3} | {90, 91, 92}
    assert drop_leaks(docs, items.limit(0)).count() == docs.count()


def test_a_changed_word_in_a_short_part_of_an_item(spark):
    question, answer = prose(400, 40).replace(".\n", " "), "ba ke lo mi tu ban"
    copy = f"{question}? {answer.replace('lo', 'changed')}."
    docs = spark.createDataFrame([(1, f"{prose(1, 50)} {copy} {prose(2, 50)}")], "doc_id long, text string")
    items = spark.createDataFrame([(7, f"{question}? {answer}.", f"{question}?", answer)],
                                  "item_id long, text string, question string, answer string")
    assert [(r["item_id"], r["answer_overlap"]) for r in find_leaks(docs, items).collect()] == [(7, 0.0)]
    assert drop_leaks(docs, items).count() == 0
    assert find_leaks(docs, items, item_text="question", answer_column="answer").count() == 0


def test_a_large_benchmark_is_searched_in_parts(spark, monkeypatch):
    monkeypatch.setattr("tabforest.llm.leaks.INDEX_POSTINGS", 40)
    items = spark.createDataFrame([(k, prose(300 + k, 30)) for k in range(8)], "item_id long, text string")
    docs = spark.createDataFrame([(k, prose(k, 50) + " " + prose(300 + k, 30)) for k in range(8)], "doc_id long, text string")
    assert sorted((r["doc_id"], r["item_id"]) for r in find_leaks(docs, items).collect()) == [(k, k) for k in range(8)]
    assert drop_leaks(docs, items).count() == 0


@pytest.mark.parametrize("rows", ["all", "none"])
def test_odd_rows(spark, odd_docs, rows):
    docs = odd_docs if rows == "all" else odd_docs.limit(0)
    items = spark.createDataFrame([(1, prose(2, 20))], "item_id long, text string")
    assert near_duplicates(docs).count() == remove_repeats(docs).count() == docs.count()
    assert [r["doc_id"] for r in find_leaks(docs, items).collect()] == ([None] if rows == "all" else [])
    kept = one_of_each(docs)
    assert kept.columns == docs.columns and kept.count() == (0 if rows == "none" else 11)
    assert drop_leaks(docs, items).schema == docs.schema
