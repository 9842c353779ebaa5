"""Corpus jobs over a folder of tables: ``(spark, base) -> DataFrame``.

Each applies one operator of this package to its whole table with the settings
used in production and returns one row per document, piece or answer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlearn.llm import bpe, language, licenses, lines, nearest, packing, quality, repeats, rules, simhash
from fleetlearn.sources.tables import load_table


def _texts(spark: SparkSession, base: str) -> DataFrame:
    return load_table(spark, base, "documents").select("doc_id", "text")


def _fold(folds: int) -> Column:
    """A document's fold, from the checksum of its id as text."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % folds


def near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(_texts(spark, base)).select("doc_id", "fingerprint", "component_id")


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Quality of every document, learned from labels outside fold 1 of 3 (``held_out``)."""
    docs = _texts(spark, base)
    model = quality.learn_quality(docs, load_table(spark, base, "labels").where(_fold(3) != 1))
    return quality.score_quality(docs, model).select("doc_id", (_fold(3) == 1).alias("held_out"), "score", "predicted")


def line_dedup(spark: SparkSession, base: str) -> DataFrame:
    """Every document's text without lines that stand, alike, elsewhere before."""
    return lines.drop_repeated_lines(_texts(spark, base))


def quality_rules(spark: SparkSession, base: str) -> DataFrame:
    """Measures and verdict of the line-first quality rules for every document."""
    return rules.filter_documents(_texts(spark, base)).drop("text")


def language_ids(spark: SparkSession, base: str) -> DataFrame:
    """Language of every document, learned outside fold 2 of 4 (``held_out``)."""
    docs = load_table(spark, base, "documents").select("doc_id", "text", "lang")
    model = language.learn_language(docs.where(_fold(4) != 2))
    return language.identify_language(docs.select("doc_id", "text"), model).select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score", "accepted")


def license_scan(spark: SparkSession, base: str) -> DataFrame:
    """Licences that documents state, with the sentences found."""
    return licenses.scan_licenses(_texts(spark, base)).select("doc_id", "licenses", "sentences")


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document without passages of 35 words or more that repeat."""
    found = repeats.remove_repeats(_texts(spark, base), min_words=35)
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), "[ \\t-\\r]+", " "))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector, by integer inner product."""
    vectors = load_table(spark, base, "embeddings").select("vec_id", nearest.whole_vector("embedding").alias("vector"))
    return nearest.top_k(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Every document's tokens in sequences of 2048."""
    return packing.pack_documents(_texts(spark, base), capacity=2048)


def byte_pair_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Digests of every document's byte-pair ids and of the bytes they decode to."""
    found = bpe.encode_documents(_texts(spark, base), decode=True)
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
