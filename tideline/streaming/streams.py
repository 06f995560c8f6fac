"""Structured Streaming jobs over line files (``line_id, file_name, line``) landing in a folder.

Every job reads with an explicit schema, keeps its progress and state in a
checkpoint folder, and writes through ``foreachBatch`` with the append-only
commit protocol of ``tideline.streaming.commits``: a micro-batch replayed
after a failure writes a new attempt, and readers see one committed attempt
per micro-batch, so each sink is exactly-once.  Running counts are written per
micro-batch and added up on reading, so no line comes too late.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tideline.operators import sessions as SE
from tideline.operators import sightings as SG
from tideline.operators.weblog import parse_access_log, timed, valid_lines
from tideline.sources.tables import LINES_SCHEMA
from tideline.streaming import commits as C
from tideline.streaming import incremental


def line_stream(spark: SparkSession, source: str, files_per_trigger: int = 1) -> DataFrame:
    """Parquet line files under ``source`` (a folder or glob) as a stream."""
    return (spark.readStream.schema(LINES_SCHEMA).option("maxFilesPerTrigger", files_per_trigger)
            .parquet(source))


def _start(df: DataFrame, checkpoint: str, sink: Callable[[DataFrame, int], None], mode: str = "append",
           available_now: bool = True) -> StreamingQuery:
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(sink)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


# ----------------------------------------------------------------------------- log streams

def log_ingest_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                      available_now: bool = True, files_per_trigger: int = 1) -> StreamingQuery:
    """Parse log lines as they arrive; valid rows to ``out/valid``, rejects to ``out/quarantine``.

    Each of the two outputs parses the lines for itself, which takes less time
    and memory than keeping the parsed rows of a micro-batch.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        rejected = parse_access_log(batch, keep=("line_id", "file_name", "line")).where(~F.col("valid"))
        C.write_batch({"valid": valid_lines(parse_access_log(batch)), "quarantine": rejected}, out, str(batch_id))

    return _start(line_stream(spark, source, files_per_trigger), checkpoint, sink, "append", available_now)


def read_log_ingest(spark: SparkSession, out: str) -> DataFrame:
    """All parsed rows written by ``log_ingest_stream``: valid and quarantined."""
    cols = ["line_id", "remote_addr", "request", "status", "ts", "hour_key", "valid", "reject_reason"]
    valid = C.read_committed(spark, out, "valid").select(*cols)
    rejected = C.read_committed(spark, out, "quarantine").select(*cols)
    return valid.unionByName(rejected)


def _count_sink(out: str, keys: list[str], count: str) -> Callable[[DataFrame, int], None]:
    """Writes each micro-batch's own counts; readers add them up.

    Nothing waits in stream state, so no line is too late to be counted, and a
    line with a time far ahead costs the others nothing.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        C.write_batch({"counts": batch.groupBy(*keys).agg(F.count(F.lit(1)).alias(count))}, out, str(batch_id))
    return sink


def _read_counts(spark: SparkSession, out: str, keys: list[str], count: str) -> DataFrame:
    """Per key, the sum over all committed micro-batches."""
    return C.read_committed(spark, out, "counts").groupBy(*keys).agg(F.sum(count).alias(count))


def hourly_views_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                        available_now: bool = True, files_per_trigger: int = 1) -> StreamingQuery:
    """Running views per logged hour, however late a line arrives."""
    rows = timed(parse_access_log(line_stream(spark, source, files_per_trigger)))
    return _start(rows.select("hour_key"), checkpoint, _count_sink(out, ["hour_key"], "views"), "append",
                  available_now)


def read_hourly_views(spark: SparkSession, out: str) -> DataFrame:
    """Current views per logged hour written by ``hourly_views_stream``."""
    return _read_counts(spark, out, ["hour_key"], "views")


def page_views_stream(spark: SparkSession, source: str, pages: DataFrame, out: str, checkpoint: str,
                      available_now: bool = True, files_per_trigger: int = 1) -> StreamingQuery:
    """Running views per tracked page (a stream-static semi-join with the page table)."""
    rows = valid_lines(parse_access_log(line_stream(spark, source, files_per_trigger)))
    allow = pages.select(F.col("page").alias("request")).distinct()
    kept = rows.join(allow, "request", "left_semi").select("request")
    return _start(kept, checkpoint, _count_sink(out, ["request"], "views"), "append", available_now)


def read_page_views(spark: SparkSession, out: str) -> DataFrame:
    """Current views per tracked page written by ``page_views_stream``."""
    return _read_counts(spark, out, ["request"], "views")


# ----------------------------------------------------------------------------- feed streams

def sightings_ingest_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                            prefix: str = "POS", available_now: bool = True,
                            files_per_trigger: int = 1) -> StreamingQuery:
    """Route and parse feed lines as they arrive; rejects also go to ``out/quarantine``."""
    s = SG.sightings(line_stream(spark, source, files_per_trigger), prefix, keep=("file_name", "line"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist()
        rejected = rows.where(F.col("reject_reason").isNotNull()).select(
            "line_id", "file_name", "line", F.col("source").alias("feed"), "reject_reason")
        C.write_batch({"sightings": rows.drop("file_name", "line"), "quarantine": rejected}, out, str(batch_id))
        rows.unpersist()

    return _start(s, checkpoint, sink, "append", available_now)


def read_sightings_ingest(spark: SparkSession, out: str) -> DataFrame:
    """All sightings rows written by ``sightings_ingest_stream``."""
    return C.read_committed(spark, out, "sightings").select("line_id", "imsi", "loc", "ts", "day", "source",
                                                            "reject_reason")


def cell_presence_stream(spark: SparkSession, source: str, out: str, checkpoint: str, prefix: str = "POS",
                         available_now: bool = True, files_per_trigger: int = 1) -> StreamingQuery:
    """Running sightings per cell, hour and subscriber; distinct subscribers are counted on read."""
    v = SG.valid_sightings(SG.sightings(line_stream(spark, source, files_per_trigger), prefix))
    rows = v.select("loc", F.date_trunc("hour", "ts").alias("hour_start"), "imsi")
    return _start(rows, checkpoint, _count_sink(out, ["loc", "hour_start", "imsi"], "n"), "append", available_now)


def read_cell_presence(spark: SparkSession, out: str) -> DataFrame:
    """Distinct subscribers and sightings per cell and hour from ``cell_presence_stream``."""
    latest = _read_counts(spark, out, ["loc", "hour_start", "imsi"], "n")
    return latest.groupBy("loc", "hour_start").agg(F.count(F.lit(1)).alias("subscribers"),
                                                   F.sum("n").cast("bigint").alias("sightings"))


def dwell_time_stream(spark: SparkSession, source: str, root: str, checkpoint: str, prefix: str = "POS",
                      available_now: bool = True, files_per_trigger: int = 1) -> StreamingQuery:
    """Dwell kept current from a stream: each micro-batch upserts its sightings and
    recomputes the parts of days it touches (late lines included)."""
    lines = line_stream(spark, source, files_per_trigger)

    def sink(batch: DataFrame, batch_id: int) -> None:
        incremental.upsert_sightings(batch.sparkSession, batch, root, True, prefix)

    return _start(lines, checkpoint, sink, "append", available_now)



# ----------------------------------------------------------------------------- visitor sessions

DEFAULT_LATENESS_S = 36 * 3600


def visitor_sessions_stream(spark: SparkSession, source: str, out: str, checkpoint: str, gap_seconds: int = SE.DEFAULT_SESSION_GAP_S,
                            lateness_seconds: int = DEFAULT_LATENESS_S, available_now: bool = True,
                            files_per_trigger: int = 1) -> StreamingQuery:
    """Visitors' sessions kept current, open ones included, however late a line arrives.

    Each micro-batch adds its lines to those of the sessions that a line up to
    ``lateness_seconds`` late may still change, and divides them anew.  Sessions
    that no such line can reach any more are closed and leave this working set,
    so it holds about that much time of the log, whatever the log's length.  A
    line that comes even later takes its client's closed sessions back into the
    working set, and they replace the earlier ones.
    """
    log = parse_access_log(line_stream(spark, source, files_per_trigger))
    rows = timed(log).select("remote_addr", "ts", "request", "valid")

    def sink(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        new = SE.request_seconds(batch).persist()
        oldest, newest = new.select(F.min("epoch"), F.max("epoch")).first()
        rows, reopened = new, new.select("remote_addr").limit(0)
        number = F.col("batch").cast("bigint")
        last = None
        if C.committed(session, out) is not None:
            last = C.read_committed(session, out, "newest").where(number < batch_id).orderBy(number.desc()).first()
        if last is not None:
            before, past = last["newest"], C.read_committed(session, out, "open").where(F.col("batch") == last["batch"])
            rows = rows.unionByName(past.select(*new.columns))
            if before is not None and oldest is not None and oldest < before - lateness_seconds:
                # only such lines make it necessary to search the closed sessions
                reopened = new.where(F.col("epoch") < before - lateness_seconds).select("remote_addr").distinct()
                closed = _still_closed(session, out, "closed", int(last["batch"])).join(reopened, "remote_addr", "left_semi")
                rows = rows.unionByName(closed.select(*new.columns))
            newest = max((n for n in (before, newest) if n is not None), default=None)
        members = SE.session_members(rows, gap_seconds, (newest or 0) - lateness_seconds - gap_seconds).persist()
        done, going = members.where("closed"), members.where("NOT closed")
        C.write_batch({"closed": done.select(*new.columns), "open": going.select(*new.columns),
                       "closed_sessions": SE.summarize_sessions(done), "open_sessions": SE.summarize_sessions(going),
                       "reopened": reopened,
                       "newest": session.range(1, numPartitions=1).select(F.lit(newest).cast("bigint").alias("newest"))}, out, str(batch_id))
        members.unpersist()
        new.unpersist()

    return _start(rows, checkpoint, sink, "append", available_now)


def _still_closed(spark: SparkSession, out: str, name: str, last: int) -> DataFrame:
    """Rows of closed sessions up to micro-batch ``last`` whose client no later micro-batch has reopened."""
    number = F.col("batch").cast("bigint")
    rows = C.read_committed(spark, out, name).where(number <= last)
    again = C.read_committed(spark, out, "reopened").where(number <= last).groupBy("remote_addr").agg(F.max(number).alias("since"))
    return rows.join(again, "remote_addr", "left").where(F.col("since").isNull() | (number >= F.col("since"))).drop("since")


def read_visitor_sessions(spark: SparkSession, out: str, gap_seconds: int = SE.DEFAULT_SESSION_GAP_S) -> DataFrame:
    """Current sessions written by ``visitor_sessions_stream``; ``is_open`` if the visitor may still go on."""
    last = C.committed(spark, out).select(F.max(F.col("batch").cast("bigint"))).first()[0]
    newest = C.read_committed(spark, out, "newest").where(F.col("batch") == str(last)).first()["newest"]
    current = C.read_committed(spark, out, "open_sessions").where(F.col("batch") == str(last))
    rows = _still_closed(spark, out, "closed_sessions", last).unionByName(current).drop("batch")
    return rows.withColumn("is_open", F.unix_seconds("session_end") >= F.lit(newest).cast("bigint") - gap_seconds)
