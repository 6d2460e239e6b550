"""Column expressions for calendars, payroll thresholds and report text."""

__all__ = []
