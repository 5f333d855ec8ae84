"""Logical-to-physical table binding and the mapping table."""

import pytest

from staffline.jobs.common import load_roster
from staffline.jobs.publishing import (
    VIEW_COMMENTS,
    bind_tables,
    extract_relations,
    publish_site_views,
    publish_views,
    view_row_counts,
)
from staffline.plans.curated import benefits_summary, leave_balances
from staffline.sources.binding import MissingSourceTable, resolve_table_names
from staffline.sources.tables import ROSTER_TABLES, read_table

REQUIRED_ONLY = ["PS_JOB", "PS_PERSON", "PS_NAMES", "PS_PERS_DATA_EFFDT", "PS_EMPLOYMENT", "PS_DEPT_TBL",
                 "PS_LOCATION_TBL", "PS_JOBCODE_TBL"]


def test_first_candidate_wins_without_regard_to_case():
    mapping = resolve_table_names(["job_data", "psjob", "ps_personal_data", "ps_names", "ps_employment",
                                   "dept_tbl", "location", "job_code"])
    assert mapping["ps_job"] == "psjob"
    assert mapping["ps_person"] == "ps_personal_data" == mapping["ps_pers_data_effdt"]
    assert mapping["ps_location_tbl"] == "location"
    assert "ps_training" not in mapping


def test_override_wins():
    mapping = resolve_table_names(REQUIRED_ONLY + ["TRAINING"], overrides={"ps_training": "lms_history"})
    assert mapping["ps_training"] == "lms_history"


def test_missing_required_table_names_it():
    with pytest.raises(MissingSourceTable, match="ps_jobcode_tbl"):
        resolve_table_names(REQUIRED_ONLY[:-1])


def test_twelve_extracts_bind_twelve_names(spark):
    names = ["ps_job", "ps_employment", "ps_person", "ps_names", "ps_pers_data_effdt", "ps_divers_ethnic",
             "ps_dept_tbl", "ps_location_tbl", "ps_jobcode_tbl", "ps_health_benefit", "ps_leave_accrual",
             "ps_training", "customer", "orders"]
    out = bind_tables(spark, names, target_schema="binding_test")
    rows = {r["logical_name"]: r["physical_name"] for r in out.collect()}
    assert len(rows) == 12 and rows["ps_job"] == "ps_job"
    again = bind_tables(spark, names, target_schema="binding_test")
    assert again.count() == 12


def test_failed_binding_writes_nothing(spark):
    with pytest.raises(MissingSourceTable):
        bind_tables(spark, ["ps_job"], target_schema="binding_never")
    assert not spark.catalog.databaseExists("binding_never")


def test_load_sources_from_a_catalog_schema(spark):
    spark.sql("CREATE SCHEMA IF NOT EXISTS hr_catalog_test")
    for name in REQUIRED_ONLY + ["JOB_DATA"]:
        spark.createDataFrame([("E1",)], "EMPLID string").write.mode("overwrite").saveAsTable(f"hr_catalog_test.{name}")
    from staffline.sources.binding import load_sources
    sources = load_sources(spark, "hr_catalog_test")
    assert set(sources) == {"ps_job", "ps_person", "ps_names", "ps_pers_data_effdt", "ps_employment",
                            "ps_dept_tbl", "ps_location_tbl", "ps_jobcode_tbl"}
    assert sources["ps_job"].count() == 1


def test_jobs_read_tables_under_their_own_names(spark, small_dir, tmp_path):
    names = {"ps_job": "PSJOB", "ps_dept_tbl": "Department", "ps_person": "people_2026"}
    for table in ROSTER_TABLES:
        if table not in ("ps_email_addresses", "ps_divers_ethnic"):
            read_table(spark, small_dir, table).write.parquet(f"{tmp_path}/{names.get(table, table)}.parquet")
    spark.conf.set("staffline.table.ps_person", "people_2026")
    try:
        got = load_roster(spark, str(tmp_path)).count()
    finally:
        spark.conf.unset("staffline.table.ps_person")
    assert got == load_roster(spark, small_dir, drop=("ps_divers_ethnic",)).count() > 0


def site(spark, source, schema, names):
    """A catalog schema whose tables go by a site's own names."""
    spark.sql(f"CREATE SCHEMA {schema}")
    for table, own in names.items():
        read_table(spark, source, table).write.saveAsTable(f"{schema}.{own}")


SITE = {
    "ps_job": "PSJOB", "ps_person": "PS_PERSONAL_DATA", "ps_names": "EMPLOYEE_NAMES", "ps_pers_data_effdt": "PERS_DATA_EFFDT",
    "ps_employment": "EMPLOYMENT", "ps_dept_tbl": "DEPT_TBL", "ps_location_tbl": "LOCATION_TBL", "ps_jobcode_tbl": "JOBCODE_TBL",
    "ps_health_benefit": "HEALTH_BENEFIT", "ps_leave_accrual": "LEAVE_ACCRUAL",
}


def test_site_views_follow_their_sources_and_outlive_the_session(spark, small_dir):
    site(spark, small_dir, "site_hr", SITE)
    for _ in range(2):
        published = publish_site_views(spark, "site_hr", overrides={"ps_names": "EMPLOYEE_NAMES"}, target_schema="site_views").collect()
    rows = {r.view_name: r for r in published}
    assert set(rows) == {"vw_employee_roster", "vw_benefits_summary", "vw_leave_balances"}
    roster = load_roster(spark, small_dir, drop=("ps_divers_ethnic",))
    other = spark.newSession()
    for view, expected in (("vw_employee_roster", roster),
                           ("vw_benefits_summary", benefits_summary(read_table(spark, small_dir, "ps_health_benefit"), roster)),
                           ("vw_leave_balances", leave_balances(read_table(spark, small_dir, "ps_leave_accrual"), roster))):
        got = other.table(f"site_views.{view}")
        assert got.dtypes == expected.dtypes
        assert sorted(map(str, got.collect())) == sorted(map(str, expected.collect()))
        assert rows[view].row_count == expected.count() > 0
        assert other.catalog.getTable(f"site_views.{view}").description == VIEW_COMMENTS[view]
    assert rows["vw_leave_balances"].source_tables == ",".join(sorted({*SITE.values()} - {"HEALTH_BENEFIT"}))
    before = rows["vw_employee_roster"].row_count
    read_table(spark, small_dir, "ps_job").write.insertInto("site_hr.PSJOB")
    assert spark.newSession().table("site_views.vw_employee_roster").count() == 2 * before


def test_a_site_without_a_required_table_publishes_nothing(spark):
    spark.sql("CREATE SCHEMA IF NOT EXISTS site_empty")
    with pytest.raises(MissingSourceTable):
        publish_site_views(spark, "site_empty", target_schema="site_never")
    assert not spark.catalog.databaseExists("site_never")


def test_hidden_views_are_not_counted(spark, small_dir):
    views = publish_views(spark, extract_relations(spark, small_dir), target_schema="view_test")
    counts = {r["view_name"]: r["row_count"] for r in view_row_counts(spark, [*views, "_hidden"], "view_test").collect()}
    assert counts["vw_employee_roster"] == load_roster(spark, small_dir).count() and set(counts) == set(views)
