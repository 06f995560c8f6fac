"""Gaps in file deliveries, on file names made up for the test."""

from tideline.operators import deliveries


def test_gaps_between_and_at_the_ends(spark):
    names = ["a/access.log-2024030423", "a/access.log-2024030502", "b/access.log-2024030500", "b/access.log-2024030500",
             "b/access.log-2024023000", "b/access.log-2024030524", "/access.log-2024030110", "c/access.log-2024030501.gz"]
    lines = spark.createDataFrame([(n,) for n in names], "file_name string")
    found = deliveries.missing_hours(deliveries.log_file_hours(lines))
    rows = {(r["source"], r["gap_start"].strftime("%d %H"), r["gap_end"].strftime("%d %H"), r["missing_hours"])
            for r in found.collect()}
    assert rows == {("a", "05 00", "05 01", 2), ("b", "04 23", "04 23", 1), ("b", "05 01", "05 02", 2)}


def test_feed_sources_and_no_files(spark):
    names = [("POS_20240304_05_g011.txt",), ("NET_20240304_07_g011.txt",), ("POS_x_20240304_05_g.txt",), (None,)]
    hours = deliveries.feed_file_hours(spark.createDataFrame(names, "file_name string"))
    assert {r["source"] for r in hours.collect()} == {"POS_g011", "NET_g011"}
    assert deliveries.missing_hours(hours.limit(0)).collect() == []
