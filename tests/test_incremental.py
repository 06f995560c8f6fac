"""Exactly-once ingestion and idempotent upserts on small made-up batches."""

from line_frames import feed_df, lines_df
from pyspark.sql import functions as F

from tideline.operators import mobility as M
from tideline.operators.sightings import sightings
from tideline.operators.weblog import parse_access_log
from tideline.streaming import incremental as INC
from tideline.streaming import streams as ST

LINE = '1.1.1.{i} - - [12/May/2024:07:11:3{i} +0000] "GET /p HTTP/1.1" 200 5 "-" "a b"'


def _batch(spark, file_name, ids):
    rows = [(i, file_name, LINE.format(i=i)) for i in ids]
    return spark.createDataFrame(rows, "line_id bigint, file_name string, line string")


def test_log_ingest_once_per_line(spark, tmp_path):
    root = str(tmp_path / "log")
    a, b = _batch(spark, "f1", [1, 2]), _batch(spark, "f2", [3, 4])
    assert INC.ingest_log_files(spark, a, root) is not None
    # A run stopped after writing its rows but before committing them.
    parse_access_log(b, keep=("line_id", "file_name", "line")).write.parquet(
        f"{root}/rows/batch=bstopped/attempt=astopped")
    assert INC.ingest_log_files(spark, a.unionByName(b), root) is not None
    assert INC.ingest_log_files(spark, a, root) is None
    got = sorted(r.line_id for r in INC.read_ingested_log(spark, root).collect())
    assert got == [1, 2, 3, 4]


def test_quarantine_gets_rejects(spark, tmp_path):
    root = str(tmp_path / "log")
    INC.ingest_log_files(spark, lines_df(spark, ["short line", LINE.format(i=1)]), root)
    q = INC.read_log_quarantine(spark, root).collect()
    assert [(r.line, r.reject_reason) for r in q] == [("short line", "short_line")]


def test_upsert_order_free_and_idempotent(spark, tmp_path):
    rows = [("POS_1", "1\t9\t0\tA\t2013-09-12 09:00:00"), ("POS_2", "1\t9\t0\tB\t2013-09-12 09:00:00"),
            ("POS_2", "1\t9\t0\tC\t2013-09-12 09:20:00"), ("NET_3", "1\t9\tD\t2013-09-13 01:00:00\tu"),
            ("POS_3", "2\t9\t0\tA\t2013-09-12 10:00:00")]
    all_rows = feed_df(spark, rows)
    want_dedup = sorted(M.dedup_seconds(sightings(all_rows)).select("imsi", "ts", "day", "loc").collect())
    want_dwell = sorted(M.dwell_time(sightings(all_rows)).collect())
    for order in ([0, 1, 2], [2, 1, 0]):
        root = str(tmp_path / f"t{order[0]}")
        files = ["POS_1", "POS_2", "NET_3"]
        for i in order:
            INC.upsert_sightings(spark, all_rows.where(F.col("file_name").isin(files[i], "POS_3")), root)
        INC.upsert_sightings(spark, all_rows.where(F.col("file_name") == "POS_2"), root)
        assert sorted(INC.read_sightings_table(spark, root).collect()) == want_dedup
        assert sorted(INC.read_dwell_table(spark, root).collect()) == want_dwell


def test_interrupted_version_is_ignored(spark, tmp_path):
    root = str(tmp_path / "t")
    first = feed_df(spark, [("POS_1", "1\t9\t0\tA\t2013-09-12 09:00:00")])
    second = feed_df(spark, [("POS_2", "1\t9\t0\tB\t2013-09-12 09:30:00")])
    INC.upsert_sightings(spark, first, root)
    # A run stopped after writing a new version of the day but before committing it.
    M.dedup_seconds(sightings(second)).select("imsi", "day", "epoch_s", "loc", F.lit(0).alias("bucket")) \
        .write.partitionBy("day", "bucket") \
        .parquet(f"{root}/sightings/version=vzzzz")
    assert {r.loc for r in INC.read_sightings_table(spark, root).collect()} == {"A"}
    INC.upsert_sightings(spark, second, root)
    assert {r.loc for r in INC.read_sightings_table(spark, root).collect()} == {"A", "B"}
    assert {(r.loc, r.dwell_seconds) for r in INC.read_dwell_table(spark, root).collect()} == {("A", 1800)}


def test_batch_rewrites_and_reads_only_touched_parts(spark, tmp_path):
    root = tmp_path / "t"
    everyone = feed_df(spark, [("POS_1", f"{i}\t9\t0\tA\t2013-09-12 09:00:00") for i in range(40)])
    INC.upsert_sightings(spark, everyone, str(root), buckets=16)
    INC.upsert_sightings(spark, feed_df(spark, [("POS_2", "7\t9\t0\tB\t2013-09-12 09:30:00")]), str(root), buckets=3)
    versions = sorted((root / "sightings").glob("version=*"))
    parts = [len(list(v.glob("day=*/bucket=*"))) for v in versions]
    assert parts[0] > 3 and parts[1] == 1
    table = INC.read_sightings_table(spark, str(root))
    assert table.count() == 41
    assert "PartitionFilters: [concat_ws" in table._jdf.queryExecution().executedPlan().toString()


def test_upsert_reads_a_batch_once(spark, tmp_path):
    read = spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    rows = [(i, "POS_1", f"{i}\t9\t0\tA\t2013-09-12 09:00:0{i}") for i in range(8)]
    lines = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(counted), "line_id bigint, file_name string, line string")
    INC.upsert_sightings(spark, lines, str(tmp_path / "t"))
    assert read.value == len(rows)


def _refuse(*args, **kwargs):
    raise AssertionError("not needed for this job")


def test_log_stream_keeps_no_rows_and_needs_no_python_worker(spark, tmp_path, monkeypatch):
    lines_df(spark, ["short line", LINE.format(i=1), LINE.format(i=2)]).write.parquet(f"{tmp_path}/in")
    monkeypatch.setattr(type(spark.range(1)), "persist", _refuse)
    monkeypatch.setattr(type(spark), "createDataFrame", _refuse)
    out = f"{tmp_path}/out"
    ST.log_ingest_stream(spark, f"{tmp_path}/in", out, f"{tmp_path}/state").awaitTermination()
    assert sorted(r.valid for r in ST.read_log_ingest(spark, out).collect()) == [False, True, True]
    assert [r.line for r in spark.read.parquet(f"{out}/quarantine").collect()] == ["short line"]


def test_upsert_needs_no_python_worker(spark, tmp_path, monkeypatch):
    batch = feed_df(spark, [("POS_1", "1\t9\t0\tA\t2013-09-12 09:00:00"), ("POS_1", "1\t9\t0\tB\t2013-09-13 09:00:00")])
    monkeypatch.setattr(type(spark), "createDataFrame", _refuse)
    INC.upsert_sightings(spark, batch, str(tmp_path / "t"))
    assert {r.loc for r in INC.read_sightings_table(spark, str(tmp_path / "t")).select("loc").toLocalIterator()} == {"A", "B"}


def test_busy_days_get_more_parts_and_dwell_needs_no_second_shuffle(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(INC, "PART_SIGHTINGS", 5)
    lines = feed_df(spark, [("POS_1", f"{i}\t9\t0\tA\t2013-09-12 09:{m}:00") for i in range(40) for m in (10, 20)])
    INC.upsert_sightings(spark, lines, str(tmp_path / "t"))
    assert {r.buckets for r in spark.read.parquet(f"{tmp_path}/t/_parts").collect()} == {16}
    assert INC.read_dwell_table(spark, str(tmp_path / "t")).where("dwell_seconds = 600").count() == 40
    dealt = INC.read_sightings_table(spark, str(tmp_path / "t")).selectExpr(
        "imsi", "day", "loc", "unix_seconds(ts) AS epoch_s", "length(imsi) AS bucket").repartition("day", "bucket")
    plan = M.dwell_from_dedup(dealt, parts=("bucket",))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
