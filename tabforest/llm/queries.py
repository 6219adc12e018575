"""The language-model data operators applied to the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforest.llm.alignment import align_tokenizers, rate_links
from tabforest.llm.archive import archived_payloads, read_archive, write_archive
from tabforest.llm.importance import resample
from tabforest.llm.jaccard import near_duplicates
from tabforest.llm.languages import identify_languages, learn_languages
from tabforest.llm.leaks import find_leaks
from tabforest.llm.packing import pack, tokenized_pieces
from tabforest.llm.private import KINDS, find_private
from tabforest.llm.quality import rate_quality
from tabforest.llm.repeats import remove_repeats
from tabforest.llm.shards import read_shards, shard_of, write_shards
from tabforest.llm.topk import top_products
from tabforest.llm.toxicity import ToxicityModel, learn_toxicity, score_toxicity
from tabforest.session import work_location

#: Rows that no model learns from, so that its results can be judged on them.
HELD_OUT = "coalesce(crc32(cast(doc_id as string)) % 5 = 0, false)"


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per document its class of near copies and how many documents it is linked with."""
    return near_duplicates(_table(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """The benchmark items that each document contains."""
    return find_leaks(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per document the probability that it is toxic, learned from the labels outside the held-out rows."""
    docs = _table(spark, root, "documents")
    model = toxicity_model(docs, _table(spark, root, "labels"))
    scored = score_toxicity(docs.select("doc_id", F.expr(HELD_OUT).alias("held_out"), "text"), model)
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model learned from the labelled documents outside the held-out rows."""
    labelled = docs.select("doc_id", "text").join(labels.select("doc_id", "toxic"), "doc_id")
    return learn_toxicity(labelled.where(f"not {HELD_OUT}"))


def private_data(spark: SparkSession, root: str) -> DataFrame:
    """Per document how much personal data it holds as written, and where all of it stands.

    ``base_sha256`` is the digest of the undisguised finds; ``spans`` lists all.
    """
    found = find_private(_table(spark, root, "documents"))
    listed = "concat_ws(',', transform({}, s -> concat_ws(':', s.kind, s.start, s.end)))"
    plain = "filter(found, s -> not s.disguised)"
    return found.select(
        "doc_id", *(F.expr(f"cast(size(filter({plain}, s -> s.kind = '{kind}')) as bigint)").alias(f"n_{kind}")
                    for kind in KINDS),
        F.sha2(F.expr(listed.format(plain)), 256).alias("base_sha256"), F.expr(listed.format("found")).alias("spans"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each tokenized document stands in sequences of 2048 tokens."""
    return packed(_table(spark, root, "documents"))


def packed(docs: DataFrame, tokenizer_file: str | None = None, with_ids: bool = False) -> DataFrame:
    """The packed pieces of documents with a checksum of their ids, and the ids themselves if asked for.

    ``tokenizer_file`` defaults to ``word_bpe_49k.json`` in ``TOKENIZER_DIR``.
    """
    pieces = tokenized_pieces(docs, tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return pack(pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                              *["ids"] * with_ids))


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer of each document lie on each other.

    ``groups_sha256`` is the digest of the groups of ids that cover the same bytes.
    """
    folder = os.environ["TOKENIZER_DIR"]
    aligned = align_tokenizers(_table(spark, root, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                               os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    return rate_links(aligned.withColumn("groups_sha256", digest).drop("groups")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's likeness to the benchmark, and the rank of those drawn in proportion to it."""
    found = resample(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    return found.select("doc_id", "n_features", "weight", "score", "rank")


def sharded_documents(spark: SparkSession, root: str, shards: int = 8) -> DataFrame:
    """Write all documents in random order to shards, and return where each stands when read back.

    ``grown_shard`` is the document's shard if there were one more.
    """
    location = work_location(spark, "shards")
    write_shards(_table(spark, root, "documents"), location, shards)
    text = F.coalesce("text", F.lit(""))
    return read_shards(spark, location).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"), "shard", "slot", shard_of(F.col("doc_id"), shards + 1).alias("grown_shard"))


def without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document stands elsewhere in passages of 35 words or more, and a digest of the rest."""
    kept = remove_repeats(_table(spark, root, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Per document its main language, learned from the languages of the rows that are not held out."""
    docs = _table(spark, root, "documents")
    found = identify_languages(docs, learn_languages(docs.where(f"not {HELD_OUT}")))
    return found.select("doc_id", F.expr(HELD_OUT).alias("held_out"), "lang_pred", "score", "shares")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages as WARC records, read them back, and return what each record holds."""
    archive = work_location(spark, "archive")
    write_archive(_table(spark, root, "pages"), archive)
    return archived_payloads(read_archive(spark, archive))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five vectors with the greatest inner products for every fiftieth vector, in steps of 1/256."""
    whole = "transform(embedding, x -> cast(floor(256 * cast(x as double)) as bigint))"
    finite = "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('inf'))"
    vectors = _table(spark, root, "embeddings").where(finite).select("vec_id", F.expr(whole).alias("vector"))
    return top_products(vectors, vectors.where("vec_id % 50 = 0"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per document the probability that it is good; sources are the hosts, and their languages the paths."""
    docs = _table(spark, root, "documents").withColumns({"host": F.col("source"), "path": F.col("lang")})
    labels = _table(spark, root, "labels").select("doc_id", "quality")
    labelled = docs.select("doc_id", "text").join(labels, "doc_id").where(f"not {HELD_OUT}")
    return rate_quality(docs, labelled)
