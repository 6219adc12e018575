"""Operators that judge or rewrite each text by itself, and those on pages and vectors."""

import os
import random
import re
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabforest.llm.archive import archived_payloads, read_archive, segment_ends, write_archive
from tabforest.llm.languages import LanguageModel, identify_languages, learn_languages
from tabforest.llm.lexicon import Automaton, ToxicityModel
from tabforest.llm.packing import fillings, pack, tokenized_pieces
from tabforest.llm.private import find_private, plain_spans, private_spans, redact_private, redacted
from tabforest.llm.quality import rate_quality
from tabforest.llm.tokens import WordEndTokenizer
from tabforest.llm.topk import top_products
from tabforest.llm.toxicity import drop_toxic, learn_toxicity, score_toxicity
from tests.llm.conftest import prose


def luhn(digits: str) -> bool:
    return sum(int(d) if k % 2 == 0 else (2 * int(d) - 9 * (int(d) > 4)) for k, d in enumerate(reversed(digits))) % 10 == 0


def test_plain_spans_equal_the_patterns():
    pick = random.Random(1)
    for letters in ("ab@.-_% 1", "0123456789 -.", "+1 2(3).-4", "1.2@a", "41111 "):
        for _ in range(4000):
            text, expected = "".join(pick.choice(letters) for _ in range(pick.randint(0, 45))), []
            for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text):
                expected.append(("email", *m.span()))
            for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
                expected += [("ip", *m.span())] * all(int(part) <= 255 for part in m[0].split("."))
            for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
                digits = re.sub("[ -]", "", m[0])
                expected += [("card", *m.span())] * (16 <= len(digits) <= 19 and luhn(digits))
            for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
                expected += [("phone", *m.span())] * (8 <= sum(c.isdigit() for c in m[0]) <= 15)
            assert plain_spans(text) == expected, text


# Made-up addresses and numbers.
@pytest.mark.parametrize(("text", "kind", "value"), [
    ("write to jane dot doe at example dot org now", "email", "jane dot doe at example dot org"),
    ("é a (at) b [dot] com.", "email", "a (at) b [dot] com"),
    ("ask ann ( @ ) example.com", "email", "ann ( @ ) example.com"),
    ("ask ann [＠] example.com", "email", "ann [＠] example.com"),
    ("ask ann [\u0430t] example [d\u043et] com", "email", "ann [\u0430t] example [d\u043et] com"),
    ("call ＋49 30 \u043ene two thr\u0435e four five", "phone", "＋49 30 \u043ene two thr\u0435e four five"),
    ("ask ann [  at\t] example.com", "email", "ann [  at\t] example.com"),
    ("ｊohn＠ｅxample．com", "email", "ｊohn＠ｅxample．com"),
    ("call plus one five five five one two three four five six", "phone", "plus one five five five one two three four five six"),
])
def test_disguised_spans_point_into_the_source(text, kind, value):
    [(found, start, end, disguised)] = private_spans(text)
    assert (found, text[start:end], disguised) == (kind, value, True)
    assert redacted(text) == text.replace(value, f"<{kind.upper()}>")


# Made-up addresses and numbers.
@pytest.mark.parametrize(("text", "plain", "whole"), [
    ("write to ann dot smith@example.com now", "smith@example.com", "ann dot smith@example.com"),
    ("call +49 30 123456 seven eight nine now", "+49 30 123456", "+49 30 123456 seven eight nine"),
])
def test_partly_disguised_data_is_found_whole(text, plain, whole):
    assert {(text[start:end], disguised) for _, start, end, disguised in private_spans(text)} == {(plain, False), (whole, True)}
    assert whole not in redacted(text) and re.fullmatch(r"(write to|call) <[A-Z]+> now", redacted(text))


def test_ordinary_prose_is_left_alone():
    for text in ("the dot at the end. One of three at home", "at 3.5 or 10 - 12 one two", "a@b", "look at this one two"):
        assert redacted(text) == text


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_automaton_equals_edit_distance():
    pick = random.Random(2)
    terms = {"".join(pick.choice("abc") for _ in range(pick.randint(5, 8))) for _ in range(12)}
    automaton = Automaton(terms)
    for _ in range(5000):
        word = "".join(pick.choice("abc") for _ in range(pick.randint(0, 9)))
        hit, nearest = automaton.match(word), min(distance(word, term) for term in terms)
        assert (hit[1] if hit else 2) == min(nearest, 2) and (not hit or distance(word, hit[0]) == hit[1])
    assert Automaton(["abcd*"]).match("abcdxyz") == ("abcd*", 0) and Automaton(["abcd*"]).match("abce") is None


def test_toxic_words_are_learned_and_caught_misspelt(spark):
    # made-up insults
    insults = ["zorgle", "blarpish", "quimfox"]
    rows = [(k, prose(k, 60) + (f" {insults[k % 3]} {insults[(k + 1) % 3]} " if k % 4 == 0 else " ") + prose(k + 1000, 9), int(k % 4 == 0))
            for k in range(400)]
    model = learn_toxicity(spark.createDataFrame([*rows, (900, None, 1), (901, "x", None)], "doc_id long, text string, toxic int"))
    assert {*insults} <= {*model.lexicon}
    assert model.score("ba zorgel zorgle blarpish ke") > 0.5 and model.score(prose(5000, 80)) < 0.5
    assert model.score("you blarpisch quimfoxx") > model.score("") and model.score(None) == model.score("")
    quoted = model.features("the word \"zorgle\" is rude")
    assert quoted[2] > 0 and quoted[0] == 0
    far = model.features('say "' + "ba " * 40 + "zorgle" + " ke" * 40 + '" aloud')
    assert far[2] > 0 and far[0] == 0 and model.features('"a" zorgle "b"')[0] > 0


def test_inflected_toxic_words_are_caught_misspelt(spark):
    # made-up insults
    rows = [(k, prose(k, 60) + (" zorgle" + "s" * (k % 8 == 0) if k % 4 == 0 else ""), int(k % 4 == 0)) for k in range(400)]
    model = learn_toxicity(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    assert any(term.endswith("*") for term in model.lexicon)
    assert model.hits("zzorgle zorgles zurgles") == {
        "zzorgle": ("zorgle", 1), "zorgles": model.hits("zorgles")["zorgles"], "zurgles": ("zorgles", 1)}
    both = Automaton(["abcdef*", "abcdef"])
    assert both.match("abcdefgh") == ("abcdef*", 0) and both.match("abxdef") == ("abcdef", 1)


def test_rare_toxic_words_are_learned_from_many_labels(spark):
    # made-up insults, one of them in under 1 % of the toxic texts
    rows = [(k, prose(k, 20) + (" quimfox" if k % 250 == 0 else " zorgle" if k % 2 == 0 else ""), int(k % 2 == 0)) for k in range(1500)]
    model = learn_toxicity(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    assert {"zorgle", "quimfox"} <= {*model.lexicon} and model.score("ba quimfox ke") > 0.5 > model.score(prose(5000, 20))


def test_toxicity_of_odd_rows(spark, odd_docs):
    model = learn_toxicity(odd_docs.withColumn("toxic", F.lit(0)))
    assert score_toxicity(odd_docs, model).where("score between 0 and 1").count() == 12
    assert drop_toxic(odd_docs, model).count() == 12 and drop_toxic(odd_docs, model, 0.0).count() == 0
    unlabelled = learn_toxicity(odd_docs.withColumn("toxic", F.lit(1)).limit(0))
    assert unlabelled.score("a") == 0.5 and drop_toxic(odd_docs, unlabelled).count() == 12
    assert ToxicityModel({}).score("word") == 0.5


@pytest.fixture(scope="module")
def tokenizer_file():

    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_word_end_tokenizer_equals_the_library(tokenizer_file):
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = WordEndTokenizer(file.read())
    pick = random.Random(4)
    parts = ["it's", "don't", "HELLO", "x1y22", "...", "“q”", "naïve", "É", "é", "日本", "<|endoftext|>", "\x1c", "!'s", "'re", "_a_",
             "½", "ß", "İ", "\0x", "$$$", "unbelievable", " ", " "]
    for _ in range(3000):
        text = "".join(pick.choice(parts) + pick.choice(["", " ", "\n", "\t "]) for _ in range(pick.randint(0, 6)))
        assert tokenizer.encode(text).tolist() == tokenizer.whole.encode(text, add_special_tokens=False).ids, text


def test_packing_places_every_id_once(spark, odd_docs, tokenizer_file):
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame([(k, prose(k, 5 * k)) for k in range(20, 90)], "doc_id long, text string"))
    pieces = tokenized_pieces(docs, tokenizer_file, 256)
    packed = pack(pieces, 256).collect()
    assert len(packed) == pieces.count() and sum(r["length"] for r in packed) == sum(r["doc_tokens"] for r in packed if r["start"] == 0)
    windows = {}
    for row in packed:
        assert len(row["ids"]) == 4 * row["length"]
        windows.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    for spans in windows.values():
        spans.sort()
        assert [a for a, _ in spans] == [0, *np.cumsum([n for _, n in spans])[:-1]] and sum(spans[-1]) <= 256
    padding = sum(256 - sum(max(s)) for s in windows.values() if sum(max(s)) not in {2 ** k for k in range(9)})
    assert padding < 3 * 256  # only the last windows lack pieces that fit
    assert pack(tokenized_pieces(docs.limit(0), tokenizer_file)).count() == 0


def test_fillings_use_all_pieces_and_fill_windows():
    pick = random.Random(6)
    lengths = {n: pick.randint(0, 500) for n in range(1, 101)}
    rows = fillings(lengths, 100)
    assert {n: sum(end - begin for length, begin, end, *_ in rows if length == n) for n in lengths} == lengths
    assert len(rows) < 2000


def test_languages_and_mixtures(spark):
    # invented languages with their own letters
    def text(letters, seed, words):
        pick = random.Random(seed)
        return " ".join("".join(pick.choice(letters) for _ in range(5)) for _ in range(words))
    rows = [(k, text("abcde" if k % 2 else "defgé", k, 40), "one" if k % 2 else "two") for k in range(60)]
    model = learn_languages(spark.createDataFrame([*rows, (99, None, "one"), (98, "abc", None)], "doc_id long, text string, lang string"))
    mixed = text("abcde", 900, 70) + " " + text("defgé", 901, 30)
    tests = [(k, text("abcde" if k % 2 else "defgé", k, 20)) for k in range(200, 230)] + [(300, mixed), (301, None), (302, " 12 !"), (303, "")]
    found = {r["doc_id"]: r for r in identify_languages(spark.createDataFrame(tests, "doc_id long, text string"), model).collect()}
    assert all(found[k]["lang_pred"] == ("one" if k % 2 else "two") and found[k]["score"] == 1 for k in range(200, 230))
    assert found[300]["lang_pred"] == "one" and 0.6 < found[300]["score"] < 0.8
    assert all((found[k]["lang_pred"], found[k]["score"]) == ("und", 0) for k in (301, 302, 303))
    none = learn_languages(spark.createDataFrame([], "text string, lang string"))
    assert isinstance(none, LanguageModel)
    assert identify_languages(spark.createDataFrame(tests, "doc_id long, text string"), none).where("lang_pred = 'und'").count() == 34


def test_archive_round_trip(spark, scratch):
    pages = [(5, "http://a/", "é" * 400), (3, None, "é" * 400), (4, "u", "short"), (6, "u", "short"), (7, "a\r\nb", None), (8, "u", ""),
             (9, "u", "WARC/1.1\r\nWARC-Warcinfo-ID: x\r\n\r\n" * 30), (None, "u", "z" * 1000), (3, None, "é" * 400), (10, "u", "\r\n" * 200)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    write_archive(table, f"{scratch}/archive", segment_bytes=333)
    found = archived_payloads(read_archive(spark, f"{scratch}/archive")).collect()
    expected = []
    for page, _, html in pages:
        payload = (html or "").encode()
        revisit = page == 5
        expected.append((page, len(payload), sha256(payload).hexdigest(),
                         "revisit" if revisit else "response", 3 if revisit else None))
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))
    write_archive(table.limit(0), f"{scratch}/empty")
    assert read_archive(spark, f"{scratch}/empty").count() == 0
    assert segment_ends(memoryview("aéé".encode()), 2) == [1, 3, 5]


def test_top_products_equal_all_products(spark):
    pick = np.random.default_rng(7)
    vectors = pick.integers(-4, 5, (300, 6))
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(1000, None), (None, [1] * 6), (1001, [1, 2])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = top_products(table, table.where("vec_id % 50 = 0")).collect()
    expected = set()
    for query in range(0, 300, 50):
        scores = vectors @ vectors[query]
        order = sorted((k for k in range(300) if k != query), key=lambda k: (-scores[k], k))[:5]
        expected |= {(query, n, k, int(scores[k])) for n, k in enumerate(order, 1)}
    assert {tuple(row) for row in found} == expected and len(found) == 30
    few = table.where("vec_id < 3")
    assert top_products(few, few.where("vec_id = 0")).count() == 2 and top_products(few.limit(0), few).count() == 0


def test_quality_shrinks_small_sites(spark):
    bad = "SPAM!! " * 30
    rows = [(k, bad if k % 2 or k < 40 else prose(k, 50), "poor" if k < 40 or k % 10 else "fine", None, int(not (k % 2 or k < 40)))
            for k in range(300)] + [(900, None, None, "p", 1), (901, "", "tiny", "p", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, host string, path string, quality int")
    found = {r["doc_id"]: r for r in rate_quality(docs.drop("quality"), docs).collect()}
    assert len(found) == 302
    assert all(found[k]["keep"] == bool(rows[k][4]) for k in range(300))
    assert found[50]["host_quality"] > found[52]["host_quality"]
    assert rate_quality(docs.drop("quality"), docs.limit(0)).where("evidence = 0.5").count() == 302
    assert rate_quality(docs.drop("quality").limit(0), docs).count() == 0


def test_odd_rows_of_private_data(spark, odd_docs):
    assert find_private(odd_docs).where("size(found) = 0").count() == 12
    assert {*map(tuple, redact_private(odd_docs).collect())} == {*map(tuple, odd_docs.collect())}
