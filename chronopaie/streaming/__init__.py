"""Structured Streaming jobs."""

from chronopaie.streaming.refresh import landed_workbooks, start_workbook_refresh

__all__ = ["landed_workbooks", "start_workbook_refresh"]
