"""Tokens of two tokenizers on the same bytes, against a plain walk over each text."""

import os
from collections import Counter
from hashlib import sha256

import pytest
import sentencepiece
from tokenizers import Tokenizer

from tabforest.llm import queries
from tabforest.llm.tokens import byte_letters
from tests.llm.conftest import prose

# made up: runs of white space, names of special tokens, a replaced space, other scripts, control characters
TEXTS = ["", "a  b   c \n\n  d ", " ", "  ", "\n", "<|endoftext|> <s>\t \t x", "▁x", "a\0b <0x41>", "日本語 テキスト　 x", "é   b",
         "don't  STOP\r\n 1234 ...", None, prose(1, 3000), prose(1, 3000), "x" * 5000, *(prose(k, 40) for k in range(20))]


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    return first, sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))


def spans(ids, token_bytes):
    found, end = [], 0
    for i in ids:
        found.append((i, end, end + len(token_bytes(i))))
        end = found[-1][2]
    return found


def walked(text, tokenizers):
    """Token counts, groups and links of one text."""
    first, second = tokenizers
    byte_of = {letter: byte for byte, letter in enumerate(byte_letters())}

    def second_bytes(i):
        piece = second.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()

    a = spans(first.encode(f" {text}", add_special_tokens=False).ids, lambda i: bytes(byte_of[c] for c in first.id_to_token(i)))
    b = spans(second.encode(text or ""), second_bytes)
    if not text or b"".join(second_bytes(i) for i, *_ in b) != f" {text}".encode():
        return 0, 0, "", []
    links, at = [], 0
    for i, begin, end in a:
        while b[at][2] <= begin:
            at += 1
        links += [(i, j) for j, low, _ in b[at:at + end - begin] if low < end]
    groups, low_a, low_b = [], 0, 0
    place_b = {end: k for k, (*_, end) in enumerate(b, 1)}
    for k, (*_, end) in enumerate(a, 1):
        if end in place_b:
            groups.append("|".join(",".join(str(i) for i, *_ in part) for part in (a[low_a:k], b[low_b:place_b[end]])))
            low_a, low_b = k, place_b[end]
    return len(a), len(b), ";".join(groups), links


@pytest.mark.parametrize("frequent", [1 << 18, 40, 1])
def test_aligned_tokens_equal_a_walk_over_each_text(spark, scratch, monkeypatch, tokenizers, frequent):
    monkeypatch.setattr("tabforest.llm.alignment.FREQUENT_PAIRS", frequent)
    rows = [*enumerate(TEXTS), (None, "a b"), (1, TEXTS[1])]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    found = [walked(text, tokenizers) for _, text in rows]
    counts, highest = Counter(pair for *_, links in found for pair in set(links)), Counter()
    for (a, _), n in counts.items():
        highest[a] = max(highest[a], n)
    expected = [(i, a, b, len(groups.split(";")) if groups else 0, len(links),
                 sum(counts[pair] == highest[pair[0]] for pair in links), sum(counts[pair] for pair in links),
                 sha256(groups.encode()).hexdigest() if groups else "") for (i, _), (a, b, groups, links) in zip(rows, found, strict=True)]
    assert Counter(tuple(row) for row in queries.aligned_tokens(spark, scratch).collect()) == Counter(expected)


def test_odd_rows_and_empty_tables(spark, scratch, odd_docs):
    odd_docs.write.parquet(f"{scratch}/all/documents.parquet")
    odd_docs.limit(0).write.parquet(f"{scratch}/none/documents.parquet")
    assert queries.aligned_tokens(spark, f"{scratch}/all").count() == odd_docs.count()
    assert queries.aligned_tokens(spark, f"{scratch}/none").count() == 0
