"""Telecom jobs over ``feed_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tideline.operators import companions as CO
from tideline.operators import mobility as M
from tideline.operators import sightings as SG
from tideline.operators.routes import moves, next_cells
from tideline.operators.routes import routine_routes as mine_routes
from tideline.session import checkpoint_root, scratch_path, use_utc
from tideline.sources import read_table


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "feed_lines")


def _all_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One sighting per subscriber and second over both kept line tables, ``feed_lines`` and ``habit_lines``."""
    lines = _lines(spark, tables_dir).unionByName(read_table(spark, tables_dir, "habit_lines"))
    return M.dedup_seconds(SG.sightings(lines))


def _sightings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SG.sightings(_lines(spark, tables_dir))


def _dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.dedup_seconds(_sightings(spark, tables_dir))


def feed_routing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Layout of every feed line: ``position`` when its file name starts with ``POS``."""
    return SG.route(_lines(spark, tables_dir))


def position_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position-feed lines as five typed fields, with short lines and bad times flagged."""
    return SG.parse_position(_lines(spark, tables_dir))


def network_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Network-feed lines as five typed fields, with short lines and bad times flagged."""
    return SG.parse_network(_lines(spark, tables_dir))


def sightings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both feeds merged into one sightings table, rejects flagged, not dropped."""
    return _sightings(spark, tables_dir)


def sightings_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One sighting per subscriber and second; the greatest cell id wins."""
    return _dedup(spark, tables_dir).select("imsi", "ts", "day", "loc")


def daily_trajectory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each subscriber-day's deduplicated sightings numbered in time order."""
    return M.trajectory(_dedup(spark, tables_dir)).select("imsi", "day", "seq", "ts", "loc")


def sighting_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time from each sighting to the next of its day, or to 23:59:59."""
    return M.sighting_intervals(_dedup(spark, tables_dir))


def active_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intervals the phone counts as on: at most sixty minutes."""
    return M.active_intervals(_dedup(spark, tables_dir))


def dwell_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dwell-time job: seconds and minutes per subscriber, cell and day."""
    return M.dwell_time(_sightings(spark, tables_dir))


def dwell_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dwell report: a tab, then ``imsi|loc|MM-dd|minutes``."""
    return M.dwell_report_lines(dwell_time(spark, tables_dir))


def power_off_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per subscriber-day, the gaps over sixty minutes that count as the phone being off."""
    return M.power_off_gaps(_dedup(spark, tables_dir))


def subscriber_active_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per subscriber: days seen, first and last day, total dwell and distinct cells."""
    s = _sightings(spark, tables_dir)
    return M.subscriber_active_days(s, M.dwell_time(s))


def imsi_device_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per subscriber: distinct devices, the device of its earliest sighting, and lines."""
    return SG.device_counts(_lines(spark, tables_dir))


def network_url_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Network usage records and distinct subscribers per day and url host."""
    return SG.network_url_hosts(_lines(spark, tables_dir))


def colocated_subscribers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of subscribers whose active intervals overlap at one cell, per day."""
    return M.colocated_subscribers(M.active_intervals(_dedup(spark, tables_dir)))


def dwell_time_by_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dwell computed from each feed alone, to compare the feeds' coverage."""
    return M.dwell_time_by_feed(_sightings(spark, tables_dir))


def dwell_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine: feed lines the dwell job cannot use, unchanged, with the reason."""
    return SG.quarantine(_lines(spark, tables_dir))


def cell_daily_dwell(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cell and day: subscribers who stayed and their total dwell."""
    return M.cell_daily_dwell(dwell_time(spark, tables_dir))


def subscriber_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per subscriber-day: sightings, cells, first and last seen, active time, off gaps."""
    return M.subscriber_daily_summary(_dedup(spark, tables_dir))


def top_cell_per_subscriber(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each subscriber's cell with the largest total dwell and its share."""
    return M.top_cell_per_subscriber(dwell_time(spark, tables_dir))


def cell_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moves between cells: consecutive sightings of a subscriber-day at different cells."""
    return M.cell_transitions(_dedup(spark, tables_dir))


def cell_hourly_subscribers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct subscribers and sightings per cell and clock hour."""
    return M.cell_presence(_sightings(spark, tables_dir), "hour_start")


def cell_daily_subscribers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct subscribers and sightings per cell and day."""
    return M.cell_presence(_sightings(spark, tables_dir), "day")


def approx_cell_daily_subscribers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cell and day, exact sightings and an estimate of distinct subscribers."""
    return M.cell_presence(_sightings(spark, tables_dir), "day", estimated=True).select(
        "loc", "day", "sightings", "subscribers_estimate")


def subscriber_cell_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits: maximal runs of consecutive sightings of a subscriber-day at one cell."""
    return M.subscriber_cell_visits(_dedup(spark, tables_dir))


def cell_hourly_occupancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscriber-seconds per cell and clock hour, intervals cut at whole hours."""
    return M.cell_hourly_occupancy(M.active_intervals(_dedup(spark, tables_dir)))


def feed_file_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed file: layout, lines read and lines rejected by reason."""
    return SG.feed_file_quality(_lines(spark, tables_dir))


def same_second_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscriber-seconds placed at more than one cell, and the cell dwell keeps."""
    return M.same_second_conflicts(_sightings(spark, tables_dir))


def feed_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid sightings by whole hours between their own hour and the hour in their file name."""
    return SG.feed_lateness(_lines(spark, tables_dir))


def approx_dwell_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cell: stays, and approximate median and 90th percentile of daily dwell."""
    return M.dwell_quantiles(dwell_time(spark, tables_dir))


def cell_movement_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells connected by subscriber moves within an hour (connected components)."""
    from pyspark.sql import functions as F

    from tideline.operators.graph import connected_components
    s = _sightings(spark, tables_dir)
    nodes = SG.valid_sightings(s).select(F.col("loc").alias("id")).distinct()
    moves = M.cell_transitions(M.dedup_seconds(s)).where(F.col("within_hour") > 0)
    cc = connected_components(nodes, moves.select(F.col("from_loc").alias("src"), F.col("to_loc").alias("dst")))
    return cc.select(F.col("id").alias("loc"), "component", "component_size")


def subscriber_mobility_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscribers clustered by when and how widely they move (k-means on dwell profiles)."""
    from tideline.operators.models import mobility_clusters, mobility_profiles
    return mobility_clusters(mobility_profiles(M.active_intervals(_dedup(spark, tables_dir))))


def home_work_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each subscriber's home and work cell; also writes the commuters per pair of cells to the shared folder."""
    checkpoint_root(spark)
    cells = M.home_work_cells(active_intervals(spark, tables_dir)).checkpoint()
    M.commuters(cells).write.parquet(scratch_path(spark, "commuters"))
    return cells


def cell_peak_occupancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The greatest number of subscribers at each cell at once on each day, and when."""
    return M.cell_peak_occupancy(M.active_intervals(_all_dedup(spark, tables_dir)))


def next_cell_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cell that each subscriber moves to next, predicted for the last three days from the moves before them."""
    return next_cells(moves(_all_dedup(spark, tables_dir)))


def routine_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The routes that subscribers with steady habits follow on at least three days and half of their days."""
    use_utc(spark)
    habits = SG.sightings(read_table(spark, tables_dir, "habit_lines"))
    return mine_routes(M.subscriber_cell_visits(M.dedup_seconds(habits)))


def travel_companions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of subscribers who were at the same cells in the same hours."""
    return CO.travel_companions(CO.trails(_all_dedup(spark, tables_dir)))
