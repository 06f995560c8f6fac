"""The corpus operators applied to whole tables: ``documents``, ``labels`` and ``benchmark``.

Each job takes the session and the folder of the tables, and returns one row
per document unless it says otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm import (
    decontamination,
    exact_dedup,
    language,
    licences,
    mixing,
    near_dedup,
    packing,
    quality,
    repeats,
    secret_scan,
    warc,
)
from tideline.session import scratch_path
from tideline.sources import read_table


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def _fold(doc_id: Column, folds: int) -> Column:
    """Fold of a document, from a checksum of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def _joined_spans(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of those whose language is known."""
    docs = _documents(spark, tables_dir)
    held_out = F.coalesce(_fold(F.col("doc_id"), 4) == 2, F.lit(False))
    model = language.fit(docs.where(~held_out))
    return language.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "n_words")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts, a digest of the fixed patterns' spans, and all spans."""
    docs = _documents(spark, tables_dir)
    model = secret_scan.fit(secret_scan.labelled_tokens(docs))
    found = secret_scan.find_secrets(docs, model)
    fixed = F.filter("found", lambda s: s["kind"] != "random")
    return found.select("doc_id", "n_assign", "n_access", "n_hex",
                        F.sha2(_joined_spans(fixed).cast("binary"), 256).alias("base_sha256"),
                        _joined_spans(F.col("found")).alias("spans"), "n_random")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labels."""
    docs = _documents(spark, tables_dir)
    held_out = F.coalesce(_fold(F.col("doc_id"), 5) == 0, F.lit(False))
    model = quality.fit(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    return quality.score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats windows of benchmark items, and of which."""
    found = decontamination.benchmark_overlap(_documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages that occur earlier in the corpus."""
    found = repeats.without_repeats(_documents(spark, tables_dir))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes from every document so that sources meet their target weights."""
    plan = mixing.mix_plan(_documents(spark, tables_dir))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def training_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus as token shards to the shared folder; one row per sequence says where it is."""
    return packing.write_shards(_documents(spark, tables_dir), scratch_path(spark, "shards"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates of every document, and whether it is the one that stays."""
    return near_dedup.near_duplicates(_documents(spark, tables_dir))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known licences that every document is or names on a line of its own."""
    return licences.find_licences(_documents(spark, tables_dir))


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of equal texts of every document, and whether it is the one that stays."""
    return exact_dedup.exact_copies(_documents(spark, tables_dir))


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page to web archives in the shared folder and read them back: one row per page."""
    archives = warc.write_archives(read_table(spark, tables_dir, "pages"), scratch_path(spark, "archives"))
    return warc.read_archives(archives, payloads=False).select(
        warc.page_of("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        warc.page_of("refers_to").alias("refers_to"), "problem")
