"""Readers: raw text files and the line tables they are staged into."""

from tideline.sources.tables import read_lines_table, read_report, read_table, read_text_lines

__all__ = ["read_lines_table", "read_report", "read_table", "read_text_lines"]
