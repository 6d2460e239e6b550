"""Where tables come from and where they are stored."""

from chronopaie.sources.tables import MonthlyTable, VersionedTable, read_table, shared_dir

__all__ = ["MonthlyTable", "VersionedTable", "read_table", "shared_dir"]
