"""Composite jobs: payroll tables, loads, documents."""
