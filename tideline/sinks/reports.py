"""Plain-text report writers.

Reports are written with the text writer, never CSV: keys are written as they
are, so an agent key keeps its opening double quote and nothing is escaped.
Every writer refuses an existing output folder.  With ``ordered=True`` lines
are range-sorted by key (code-point order), so the files follow each other in
key order; ``single_file=True`` writes one file, sorted by a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.operators.mobility import dwell_report_lines, report_line


def write_lines(lines: DataFrame, path: str, order_by: list[Column] | None = None,
                single_file: bool = False) -> None:
    """Write the one string column of ``lines`` as text; fail if ``path`` exists."""
    out = lines.repartition(1) if single_file else lines
    if order_by:
        out = out.sortWithinPartitions(*order_by) if single_file else out.orderBy(*order_by)
    out.select(F.col(out.columns[0]).alias("value")).write.mode("errorifexists").text(path)


def write_count_report(counts: DataFrame, key: str, value: str, path: str, ordered: bool = False,
                       single_file: bool = False) -> None:
    """``key<TAB>count`` lines, one per row."""
    lines = counts.select(F.col(key).alias("_k"),
                          F.concat_ws("\t", F.col(key), F.col(value).cast("string")).alias("line"))
    order = [F.col("_k")] if ordered else None
    write_lines(lines.select("line", "_k") if ordered else lines.select("line"), path, order, single_file)


def write_dwell_report(dwell: DataFrame, path: str, ordered: bool = False, single_file: bool = False) -> None:
    """The dwell report: a tab, then ``imsi|loc|MM-dd|minutes``; with order, by imsi, day, loc."""
    if ordered:
        keyed = dwell.select(report_line().alias("line"),
                             "imsi", "day", "loc")
        write_lines(keyed, path, [F.col("imsi"), F.col("day"), F.col("loc")], single_file)
    else:
        write_lines(dwell_report_lines(dwell), path, None, single_file)


def write_traffic_reports(report: DataFrame, path: str, ordered: bool = False) -> None:
    """One report folder per metric (``metric=page``, ``metric=ip``, ...) from one pass.

    ``report`` is ``(metric, key, value)`` as built by ``traffic_report``;
    it is computed once and split by the partitioned writer.  With ``ordered``
    the files of each folder follow each other in key order.
    """
    if ordered:
        report = report.orderBy("metric", "key")
    lines = report.select("metric", F.concat_ws("\t", "key", F.col("value").cast("string")).alias("value"))
    lines.write.mode("errorifexists").partitionBy("metric").text(path)
