"""Each job against its plain-SQL restatement, run by DuckDB on the same tables."""

import pytest

from chronopaie import jobs
from chronopaie.operators import quality_sql
from chronopaie.plans import payroll_sql
from conftest import duckdb_rows, normalized

CASES = {
    "load_employes": (jobs.load_employes, quality_sql.LOAD_EMPLOYES_SQL),
    "load_chantiers": (jobs.load_chantiers, quality_sql.LOAD_CHANTIERS_SQL),
    "upsert_employes": (jobs.upsert_employes, quality_sql.UPSERT_EMPLOYES_SQL),
    "upsert_chantiers": (jobs.upsert_chantiers, quality_sql.UPSERT_CHANTIERS_SQL),
    "dimension_duplicates": (jobs.dimension_duplicates, quality_sql.DIMENSION_DUPLICATES_SQL),
    "namesake_employees": (jobs.namesake_employees, quality_sql.NAMESAKE_EMPLOYEES_SQL),
    "dimension_changes": (jobs.dimension_changes, quality_sql.DIMENSION_CHANGES_SQL),
    "site_hours": (jobs.site_hours, payroll_sql.SITE_HOURS_SQL),
    "daily_timesheet": (jobs.daily_timesheet, payroll_sql.DAILY_TIMESHEET_SQL),
    "weekly_overtime": (jobs.weekly_overtime, payroll_sql.WEEKLY_OVERTIME_SQL),
    "monthly_payroll": (jobs.monthly_payroll, payroll_sql.MONTHLY_PAYROLL_SQL),
    "zone_allowances": (jobs.zone_allowances, payroll_sql.ZONE_ALLOWANCES_SQL),
    "timesheet_refresh_audit": (jobs.timesheet_refresh_audit, quality_sql.TIMESHEET_REFRESH_AUDIT_SQL),
}


@pytest.mark.parametrize("folder_name", ["sf0001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, request, folder_name, name):
    folder = request.getfixturevalue(folder_name)
    job, sql = CASES[name]
    df = job(spark, folder)
    columns, expected = duckdb_rows(folder, sql)
    assert df.columns == columns
    assert normalized(df.collect()) == normalized(expected)
