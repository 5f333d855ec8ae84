"""Retention and anonymous release, and counting in two columns, on rows made up for the tests."""

import random

from staffline.jobs import privacy
from staffline.operators.dominance import with_greater_in_both
from tests.builders import Extracts


def test_expired_people_leave_every_table_and_no_reference_stays(spark, tmp_path):
    x = Extracts()
    x.person("OLD", hire="1990-01-01")
    x.person("OLD", hire="1990-01-01", effdt="2000-01-01", status="T", with_person=False)
    x.person("EDGE", effdt="2010-01-01", status="R")  # exactly at the limit: stays
    x.person("BACK", effdt="2000-01-01", status="T")
    x.person("BACK", effdt="2030-01-01", status="A", with_person=False)  # a later row counts, too
    x.person("TWO", effdt="2000-01-01", status="T")
    x.person("TWO", effdt="2001-01-01", rcd=1, with_person=False)  # the second job goes on
    x.person("LED", supervisor="OLD")
    x.person("LED", supervisor="OLD", with_person=False)  # a repeated row
    tables = x.frames(spark)
    people = privacy.expired_people(tables["ps_job"], "2017-01-01", 7)
    assert [r.EMPLID for r in people.collect()] == ["OLD"]
    report = {r.table_name: tuple(r)[1:] for r in privacy.erase_people(tables, people, str(tmp_path / "first")).collect()}
    assert report["ps_job"] == (9, 2, 1, 2, 7)
    assert report["ps_person"] == (5, 1, 1, 0, 4)
    assert report["ps_dept_tbl"] == (1, 0, 0, 0, 1)
    kept = {name: spark.read.parquet(str(tmp_path / "first" / f"{name}.parquet")) for name in tables}
    assert kept["ps_job"].columns == tables["ps_job"].columns
    assert {r.SUPERVISOR_ID for r in kept["ps_job"].collect()} == {" "}
    again = privacy.erase_people(kept, privacy.expired_people(kept["ps_job"], "2017-01-01", 7), str(tmp_path / "second")).collect()
    assert all(r.rows_erased == r.references_cleared == 0 and r.rows_in == r.rows_out for r in again)


def test_references_go_in_rows_without_a_person(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(privacy, "broadcast_if_bounded", lambda side: side.hint("merge"))  # as for a list too long to broadcast
    rows = [("A", "OLD", 1), ("A", "B", 2), ("A", "OLD", 1), (None, "OLD", 3), (None, None, 4), ("OLD", "OLD", 5), ("B", None, 6)]
    jobs = spark.createDataFrame(rows, "EMPLID string, SUPERVISOR_ID string, n int")
    report = privacy.erase_people({"ps_job": jobs}, spark.createDataFrame([("OLD",), ("OLD",)], "EMPLID string"), str(tmp_path / "out"))
    assert [tuple(r) for r in report.collect()] == [("ps_job", 7, 1, 1, 3, 6)]
    kept = spark.read.parquet(str(tmp_path / "out" / "ps_job.parquet")).collect()
    assert sorted(map(tuple, kept), key=lambda r: (r[2], str(r))) == [("A", " ", 1), ("A", " ", 1), ("A", "B", 2), (None, " ", 3), (None, None, 4), ("B", None, 6)]


def test_small_groups_give_up_detail_until_they_are_large_enough(spark):
    rows = ([("D1", "NRS", "25-34", "White", "Female", 10)] * 2 + [("D2", "NRS", "25-34", "White", "Female", 20), ("D3", "NRS", "25-34", "White", "Female", None)]
            + [(None, "ADM", "55+", "Asian", "Male", 40), ("D1", "IT", "35-44", "Asian", "Male", 60)] + [("D9", "X", "55+", "White", None, 1)])
    people = spark.createDataFrame(rows, "DEPTID string, JOB_FAMILY string, AGE_BAND string, ETHNICITY_DESC string, GENDER_DESC string, ANNUAL_RT int")
    assert {tuple(r) for r in privacy.release_groups(people, 2).collect()} == {
        (0, "D1", "NRS", "25-34", "White", "Female", 2, 10.0), (1, None, "NRS", "25-34", "White", "Female", 2, None),
        (3, None, None, None, "Asian", "Male", 2, 50.0)}
    assert privacy.release_groups(people.limit(0), 2).count() == 0


def test_greater_in_both_columns_equals_comparing_all_pairs(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice("ab"), rng.randrange(40), rng.randrange(0, 900, 7)) for i in range(400)] + [(900, "c", 1, 1)]
    want = {}
    for i, g, x, y in rows:
        above = [v for _, h, u, v in rows if h == g and u > x and v > y]
        if above:
            want[i] = (len(above), max(above))
    df = spark.createDataFrame(rows, "i int, g string, x int, y int")
    got = {r.i: (r.n, r.top) for r in with_greater_in_both(df, ["g"], "x", "y", "n", "top").collect()}
    assert got == want
