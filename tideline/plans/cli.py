"""Command-line runner: run one named job over a tables folder and write its result.

    python -m tideline JOB TABLES_DIR OUTPUT_DIR [--single-file]
    python -m tideline JOB TEXT_DIR OUTPUT_DIR --text [--pages PAGES_FILE]

With ``--text`` the input is a folder (or glob) of raw text files: access logs
for the log reports and ``access_log_parse``, or position and network feed
files, routed by file name, for ``dwell_time`` and the feed parse jobs.  Only a
newline ends a line, so a carriage return stays part of it, as in the tables.
``--pages`` names a text file with one tracked page per line.

Count reports (``views_by_page``, ``hits_by_ip``, ``views_by_agent``,
``views_by_hour``, ``views_by_referrer``, ``unique_ips_by_page``) are written
as ``key<TAB>count`` text in key order; ``traffic_report`` and
``count_report_lines`` as one text folder per metric, in key order;
``dwell_time`` and ``dwell_report_lines`` as the dwell text report; every other
job as Parquet.  An existing output folder is never written into.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.operators import mobility as M
from tideline.operators import traffic as T
from tideline.operators.sightings import parse_network, parse_position, sightings
from tideline.operators.weblog import parse_access_log
from tideline.plans import client_jobs, delivery_jobs, mobility_jobs, site_jobs, weblog_jobs
from tideline.session import use_utc
from tideline.sinks import write_count_report, write_dwell_report, write_traffic_reports
from tideline.sources import read_text_lines

# Count reports: job name -> (key column, count column).
COUNT_REPORTS = {
    "views_by_page": ("request", "views"),
    "hits_by_ip": ("remote_addr", "hits"),
    "views_by_agent": ("http_user_agent", "views"),
    "views_by_hour": ("hour_key", "views"),
    "views_by_referrer": ("referer_domain", "views"),
    "unique_ips_by_page": ("request", "unique_ips"),
}


JOB_MODULES = (weblog_jobs, mobility_jobs, client_jobs, site_jobs, delivery_jobs)


def job_names() -> list[str]:
    """Every job runnable by name."""
    names = []
    for mod in JOB_MODULES:
        names += [n for n in dir(mod) if not n.startswith("_") and callable(getattr(mod, n))
                  and getattr(getattr(mod, n), "__module__", "") == mod.__name__]
    return sorted(names)


# Jobs that return the lines of a report: the job whose writer writes that report.
REPORT_LINES = {"count_report_lines": "traffic_report", "dwell_report_lines": "dwell_time"}

# Jobs that parse feed files: job name -> operator over their lines.
FEED_PARSERS = {"sightings": sightings, "position_parse": parse_position, "network_parse": parse_network}

TEXT_JOBS = (*COUNT_REPORTS, *FEED_PARSERS, "access_log_parse", "traffic_report", "dwell_time")


def text_job(spark: SparkSession, job: str, text_dir: str, pages_file: str | None = None) -> DataFrame:
    """``job`` over raw text files: access logs, or feed files routed by name."""
    use_utc(spark)
    lines = read_text_lines(spark, text_dir, line_sep="\n").withColumn("line_id", F.monotonically_increasing_id())
    if job == "dwell_time":
        return M.dwell_time(sightings(lines))
    if job in FEED_PARSERS:
        return FEED_PARSERS[job](lines)
    log = parse_access_log(lines)
    if job == "access_log_parse":
        return log
    pages = None
    if pages_file is not None:
        pages = read_text_lines(spark, pages_file).select(F.col("line").alias("page"))
    metric = {"views_by_agent": T.views_by_agent, "views_by_hour": T.views_by_hour,
              "views_by_referrer": T.views_by_referrer}
    if job in metric:
        return metric[job](log)
    if pages is None:
        raise ValueError(f"{job} needs --pages")
    paged = {"views_by_page": T.views_by_page, "hits_by_ip": T.hits_by_ip,
             "unique_ips_by_page": T.unique_ips_by_page, "traffic_report": T.traffic_report}
    return paged[job](log, pages)


def run(spark: SparkSession, job: str, tables_dir: str, output_dir: str, single_file: bool = False,
        text: bool = False, pages_file: str | None = None) -> None:
    """Run ``job`` over ``tables_dir`` (or raw text files) and write its result to ``output_dir``."""
    if job not in job_names():
        raise ValueError(f"unknown job {job!r}")
    job = REPORT_LINES.get(job, job)
    if text:
        if job not in TEXT_JOBS:
            raise ValueError(f"{job} does not run on raw text; use the Parquet tables")
        df = text_job(spark, job, tables_dir, pages_file)
    else:
        mod = next(mod for mod in JOB_MODULES if hasattr(mod, job))
        df = getattr(mod, job)(spark, tables_dir)
    if job in COUNT_REPORTS:
        key, value = COUNT_REPORTS[job]
        write_count_report(df, key, value, output_dir, ordered=True, single_file=single_file)
    elif job == "traffic_report":
        write_traffic_reports(df, output_dir, ordered=True)
    elif job == "dwell_time":
        write_dwell_report(df, output_dir, ordered=True, single_file=single_file)
    else:
        df.write.mode("errorifexists").parquet(output_dir)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tideline", description="Run a named log or dwell job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("tables_dir", help="folder holding weblog_lines, feed_lines and tracked_pages "
                                           "(or raw text files with --text)")
    parser.add_argument("output_dir", help="folder to create for the result")
    parser.add_argument("--single-file", action="store_true", help="write text reports as one file")
    parser.add_argument("--ui", action="store_true", help="start Spark's web UI (off by default)")
    parser.add_argument("--text", action="store_true", help="input is a folder of raw text files")
    parser.add_argument("--pages", help="text file with one tracked page per line (with --text)")
    args = parser.parse_args(argv)
    if spark is None:
        builder = SparkSession.builder.appName(f"tideline-{args.job}")
        if not args.ui:
            builder = builder.config("spark.ui.enabled", "false")
        spark = builder.getOrCreate()
    run(spark, args.job, args.tables_dir, args.output_dir, args.single_file, args.text, args.pages)
    return 0


if __name__ == "__main__":
    sys.exit(main())
