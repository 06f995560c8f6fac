"""Incremental jobs for files that arrive in batches, in any order, possibly twice.

Nothing is overwritten or deleted; every write lands in a fresh folder and a
commit record, written last, makes it visible (``tideline.streaming.commits``).

Log ingestion (``ingest_log_files``)
    A batch's parsed rows and its rejected lines are written, then its file
    list is committed.  Later batches skip files already committed.  A stop at
    any point leaves at most an uncommitted attempt, which readers ignore and
    the next run redoes.

Sightings upsert and dwell refresh (``upsert_sightings``)
    Both tables are split by day and by a hash bucket of the subscriber.  A
    batch writes a new version of each part it touches (old rows of the part
    merged with the batch, greatest cell per subscriber-second; dwell computed
    from the merged rows while they are at hand), then commits the list of parts it versioned.  Readers scan each part's latest
    committed version only.  The merge is idempotent and independent of batch
    order.  Batches are applied by one writer at a time.  Superseded versions
    stay on disk until the owner of the tables removes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.operators import mobility as M
from tideline.operators import sightings as SG
from tideline.operators.weblog import parse_access_log
from tideline.streaming import commits as C

INGESTED_COLUMNS = ("line_id", "remote_addr", "request", "status", "ts", "hour_key", "http_user_agent",
                    "referer_domain", "valid", "reject_reason")


def ingest_log_files(spark: SparkSession, batch: DataFrame, table_path: str) -> str | None:
    """Add the lines of files not yet ingested; returns the committed batch id or None.

    ``batch`` has ``line_id, file_name, line`` and holds whole files.
    """
    done = C.read_committed(spark, table_path, "files") if C.committed(spark, table_path) is not None else None
    new = batch
    if done is not None:
        new = batch.join(done.select("file_name").distinct(), "file_name", "left_anti")
    batch_id = "b" + uuid.uuid4().hex
    attempt = C.new_attempt()
    rows_path = C.attempt_path(table_path, "rows", batch_id, attempt)
    parse_access_log(new, keep=("line_id", "file_name", "line")).write.parquet(rows_path)
    written = spark.read.parquet(rows_path)
    files = written.select("file_name").distinct()
    if files.isEmpty():
        return None
    written.where(~F.col("valid")).select("line_id", "file_name", "line", "reject_reason") \
        .write.parquet(C.attempt_path(table_path, "quarantine", batch_id, attempt))
    files.coalesce(1).write.parquet(C.attempt_path(table_path, "files", batch_id, attempt))
    C.commit(spark, table_path, batch_id, attempt)
    return batch_id


def read_ingested_log(spark: SparkSession, table_path: str) -> DataFrame:
    """The parsed log table: rows of committed batches only."""
    return C.read_committed(spark, table_path, "rows").select(*INGESTED_COLUMNS)


def read_log_quarantine(spark: SparkSession, table_path: str) -> DataFrame:
    """Rejected lines of committed batches."""
    return C.read_committed(spark, table_path, "quarantine").drop("batch")


# ----------------------------------------------------------------------------- versioned tables

DEFAULT_BUCKETS = 4
PART_SIGHTINGS = 500_000  # parts are the unit of parallel work, so busy days get more of them


def _next_version(spark: SparkSession, root: str, buckets: int | None) -> tuple[str, int | None]:
    """One above the last committed version, so that order never depends on a clock, and the table's bucket count."""
    number = 0
    log = C.read_or_none(spark, f"{root}/_parts")
    if log is not None:
        number, buckets = log.select(F.max(F.substring("version", 2, 20).cast("bigint")), F.max("buckets")).first()
    return f"v{number + 1:020d}{uuid.uuid4().hex[:8]}", buckets


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("imsi"), F.lit(buckets)).cast("int").alias("bucket")


def _buckets_for(batch: DataFrame) -> int:
    """Enough parts for the fullest day of ``batch`` to hold ``PART_SIGHTINGS`` each."""
    most = batch.groupBy("day").count().agg(F.max("count")).first()[0] or 0
    return max(DEFAULT_BUCKETS, -(-most // PART_SIGHTINGS))


def _current(spark: SparkSession, root: str, table: str, parts: list[str] | None = None) -> DataFrame | None:
    """Latest committed version of each part of ``table`` (optionally only ``parts``, as ``day/bucket``).

    The versions are compared with partition columns alone, so the scan skips
    the files of all others.
    """
    log = C.read_or_none(spark, f"{root}/_parts")
    data = C.read_or_none(spark, f"{root}/{table}")
    if log is None or data is None:
        return None
    part = F.concat_ws("/", F.col("day").cast("string"), F.col("bucket").cast("string"))
    latest = log.groupBy(part.alias("part")).agg(F.max("version").alias("version"))
    if parts is not None:
        latest = latest.where(F.col("part").isin(parts))
    live = [f"{r.version}/{r.part}" for r in latest.collect()]
    return data.where(F.concat_ws("/", "version", part).isin(live))


def upsert_sightings(spark: SparkSession, batch_lines: DataFrame, root: str, with_dwell: bool = True,
                     prefix: str = "POS", max_gap_seconds: int = M.DEFAULT_MAX_GAP_S,
                     buckets: int | None = None) -> str | None:
    """Merge a batch of feed lines into ``root/sightings`` and refresh ``root/dwell``.

    ``sightings`` holds one row per subscriber-second (greatest cell wins);
    ``dwell`` is computed anew for the parts that the batch touches.  ``buckets``
    is the number of parts of a day; the first batch fixes it, by its fullest day
    if none is given.  Old and new rows are dealt out to the parts once, and both
    tables are written from there.  Returns the new version, or None for a batch
    with no valid sighting.
    """
    version, buckets = _next_version(spark, root, buckets)
    # kept, as the parts must be known before their old rows are read, and parsing the lines takes longest
    b = SG.valid_sightings(SG.sightings(batch_lines, prefix)).select("imsi", "day", "epoch_s", "loc").persist()
    buckets = buckets or _buckets_for(b)
    touched = b.select("day", _bucket(buckets)).distinct()
    parts = [f"{r.day}/{r.bucket}" for r in touched.collect()]
    if not parts:
        b.unpersist()
        return None
    old = _current(spark, root, "sightings", parts)
    merged = b if old is None else old.select(*b.columns).unionByName(b)
    merged = merged.select("*", _bucket(buckets)).repartition("day", "bucket").groupBy("day", "bucket", "imsi", "epoch_s").agg(
        F.max("loc").alias("loc"))
    if with_dwell:
        merged = merged.sortWithinPartitions("day", "bucket", "imsi", "epoch_s").persist()
    merged.write.partitionBy("day", "bucket").parquet(f"{root}/sightings/version={version}")
    if with_dwell:
        M.dwell_from_dedup(merged, max_gap_seconds, ("bucket",)).write.partitionBy("day", "bucket").parquet(f"{root}/dwell/version={version}")
        merged.unpersist()
    # taken from the batch, since local rows would start a Python worker for each upsert
    touched.select(F.lit(version).alias("version"), "day", "bucket", F.lit(buckets).alias("buckets")).coalesce(1) \
        .write.mode("append").parquet(f"{root}/_parts")
    b.unpersist()
    return version


def read_sightings_table(spark: SparkSession, root: str) -> DataFrame:
    """The deduplicated sightings table: ``imsi, ts, day, loc``."""
    s = _current(spark, root, "sightings")
    if s is None:
        return spark.createDataFrame([], "imsi string, ts timestamp, day date, loc string")
    return s.select("imsi", F.timestamp_seconds("epoch_s").alias("ts"), "day", "loc")


def read_dwell_table(spark: SparkSession, root: str) -> DataFrame:
    """The dwell table: ``imsi, loc, day, dwell_seconds, dwell_minutes``."""
    d = _current(spark, root, "dwell")
    if d is None:
        return spark.createDataFrame([], "imsi string, loc string, day date, dwell_seconds bigint, "
                                         "dwell_minutes double")
    return d.select("imsi", "loc", "day", "dwell_seconds", "dwell_minutes")
