"""Staged line tables built from Python strings."""


def lines_df(spark, lines, file_name="access.log-2024051207"):
    """A staged line table from Python strings."""
    rows = [(i + 1, file_name, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id bigint, file_name string, line string")


def feed_df(spark, rows):
    """A staged feed table from (file_name, line) pairs."""
    return spark.createDataFrame([(i + 1, f, line) for i, (f, line) in enumerate(rows)],
                                 "line_id bigint, file_name string, line string")
