"""Small made-up documents for the tests of the training-data operators."""

import random

import pytest


WORDS = [a + b + c for a in ("ba", "ke", "lo", "mi", "tu") for b in ("n", "r", "s", "") for c in ("da", "fe", "go", "pi")]


def prose(seed: int, words: int) -> str:
    """Made-up sentences, the same for a seed."""
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + pick.choice(["", "", "", ",", ".\n"]) for _ in range(words))


@pytest.fixture()
def odd_docs(spark):
    """Rows with nulls, empty and long texts, repeats, and columns named like those the operators make."""
    texts = [(1, prose(1, 80)), (2, None), (3, ""), (4, " \n\t "), (5, "...!"), (6, "one two"), (None, prose(2, 60)),
             (1, prose(1, 80)), (7, prose(3, 20_000)), (8, "x" * 70_000), (9, "é\u0000ß 日本語"), (None, None)]
    names = ("key", "id", "team", "root", "score", "class_id", "text_hash", "id_", "hash_", "stays", "length", "found")
    return spark.createDataFrame([(i, t, *[k] * len(names)) for k, (i, t) in enumerate(texts)],
                                 "doc_id long, text string, " + ", ".join(f"{name} int" for name in names))
