"""Documents drawn to resemble a target, against plain counting."""

import math
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

from tabforest.llm import queries
from tabforest.llm.importance import resample
from tests.llm.conftest import prose


def runs(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda found: found[0].lower(), text or ""))
    return len(words), [crc32(" ".join(words[k:k + n]).encode()) % 10_000 for n in (1, 2, 3) for k in range(len(words) - n + 1)]


def test_drawn_documents_equal_plain_counting(spark, scratch):
    texts = [prose(k, 10 + k) for k in range(80)]
    texts += [None, "", "...", "One", "ÀB two", "x\0y z" * 30, texts[70], prose(5, 9000)]
    items = [prose(70, 30), None, "", "one two"]
    rows = [*enumerate(texts), (None, texts[60]), (6, texts[70]), (6, texts[70])]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([*enumerate(items)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    source, target = (Counter(b for text in many for b in runs(text)[1]) for many in ([text for _, text in rows], items))
    gains = [math.floor(1000 * math.log((target[b] + 1) * (source.total() + 10_000) / ((source[b] + 1) * (target.total() + 10_000))))
             for b in range(10_000)]
    expected, long_enough = [], []
    for i, text in rows:
        words, found = runs(text)
        noise = (int(sha256(f"42:{'' if i is None else i}".encode()).hexdigest()[:8], 16) + 0.5) / 4294967296
        weight = sum(gains[b] for b in found)
        expected.append((i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log(noise)))))
        long_enough += [expected[-1]] * (words >= 20)
    best = sorted(long_enough, key=lambda row: (-row[3], row[0] is None, row[0]))[:5 * len(long_enough) // 100]

    found = queries.benchmark_like_documents(spark, scratch).collect()
    assert Counter(tuple(row)[:4] for row in found) == Counter(expected)
    assert [tuple(row) for row in sorted((row for row in found if row["rank"]), key=lambda row: row["rank"])] == [
        (*row, rank) for rank, row in enumerate(best, 1)]


def test_the_sample_resembles_the_target(spark):
    texts = [prose(k, 60) + (" zorgle blarpish quimfox" * 20 if k % 10 == 0 else "") for k in range(400)]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    target = spark.createDataFrame([("zorgle blarpish quimfox " * 5000,)], "text string")
    drawn = [row["doc_id"] for row in resample(docs, target, percent=10).where("rank is not null").collect()]
    assert len(drawn) == 40 and sum(k % 10 == 0 for k in drawn) > 30


def test_odd_rows_and_empty_tables(spark, odd_docs):
    target = odd_docs.select("text")
    assert resample(odd_docs, target).count() == odd_docs.count()
    assert resample(odd_docs, target.limit(0), percent=100).where("rank is not null").count() == 4
    assert resample(odd_docs.limit(0), target).count() == 0
