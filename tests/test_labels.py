"""Decode and band expressions agree with plain Python lookups."""

from hypothesis import given, settings
from hypothesis import strategies as st

from staffline.functions import labels
from staffline.functions.rules import SERVICE_LINE_EXAMPLE_RULES
from staffline.plans.metric_views import METRIC_VIEWS

CODES = st.one_of(st.none(), st.sampled_from(["A", "T", "L", "P", "R", "S", "W", "D", "a", " A", "", "X", "it's"]))


@settings(max_examples=5, deadline=None)
@given(st.lists(CODES, min_size=1, max_size=30))
def test_decode_matches_dictionary_lookup(spark, codes):
    df = spark.createDataFrame([(c,) for c in codes], "code string")
    got = [r[0] for r in df.select(labels.decode("code", labels.EMPLOYEE_STATUS_LABELS)).collect()]
    assert got == [labels.EMPLOYEE_STATUS_LABELS.get(c, c) if c is not None else None for c in codes]
    fallback = [r[0] for r in df.select(labels.decode("code", labels.FULL_PART_TIME_LABELS, "Per Diem")).collect()]
    assert fallback == [labels.FULL_PART_TIME_LABELS.get(c, "Per Diem") if c is not None else "Per Diem" for c in codes]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(-5, 120)), min_size=1, max_size=30))
def test_age_band_matches_first_bound(spark, ages):
    df = spark.createDataFrame([(a,) for a in ages], "age bigint")
    got = [r[0] for r in df.select(labels.band("age", labels.AGE_BANDS, labels.AGE_BAND_LAST)).collect()]

    def expected(age):
        for bound, label in labels.AGE_BANDS:
            if age is not None and age < bound:
                return label
        return labels.AGE_BAND_LAST
    assert got == [expected(a) for a in ages]


def test_service_line_ranges_compare_strings(spark):
    df = spark.createDataFrame([("100",), ("1050",), ("15",), ("199",), ("2",), ("40",), ("399",), (None,)], "d string")
    got = [r[0] for r in df.select(SERVICE_LINE_EXAMPLE_RULES.service_line("d")).collect()]
    # As strings, '2' sorts before '200' and '40' after '399', so neither falls in a range.
    assert got == ["Home Health", "Home Health", "Home Health", "Home Health", "Corporate", "Corporate", "Pharmacy",
                   "Corporate"]


def test_every_measure_is_described():
    measures = [m for view in METRIC_VIEWS.values() for m in view.measures]
    assert len(measures) >= 25 and all(m.comment and m.synonyms and m.display_name for m in measures)
