"""Writers for plain-text reports."""

from tideline.sinks.reports import write_count_report, write_dwell_report, write_lines, write_traffic_reports

__all__ = ["write_count_report", "write_dwell_report", "write_lines", "write_traffic_reports"]
