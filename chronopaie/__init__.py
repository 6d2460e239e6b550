"""Spark-native timesheet and payroll preparation.

Time entries, staff rosters and work sites land as spreadsheets. This package
turns them into stored tables kept current with keyed upserts, and rolls the
entries up into daily, weekly and monthly payroll tables (hours, overtime,
meals and allowances per travel zone) with one report per employee and period.

Every step is a ``DataFrame -> DataFrame`` function built on the DataFrame API,
so Catalyst plans it and the work runs on executors.
"""

__all__ = []
