"""Possible duplicate people (names and dates made up for the test)."""

import datetime as dt
import itertools
import re

from staffline.jobs.quality import duplicate_people


def _norm(s):
    return None if s is None else re.sub(r"\s+", " ", s.strip()).lower()


def test_pairs_match_a_brute_force_comparison(spark):
    names = [
        ("E1", "PRI", " Ana  María ", "López"), ("E2", "PRI", "ana maría", "LÓPEZ "), ("E3", "PRI", "Ana Maria", "Lopez"),
        ("E4", "PRI", "ANA MARÍA", "lópez"), ("E4", "PRF", "Ana", "López"), ("E5", "PRI", "Zoë", "Ng"),
        ("E6", "PRI", "zoë", "ng"), ("E6", "PRI", "Zoe", "Ng"), ("E7", "PRI", None, "Ng"), ("E8", "PRI", "Иван", "ПЕТРОВ"),
        ("E9", "PRI", "иван", "петров"),
    ]
    born = {"E1": dt.date(1980, 1, 1), "E2": dt.date(1980, 1, 1), "E3": dt.date(1980, 1, 1), "E4": dt.date(1980, 1, 1),
            "E5": dt.date(1990, 5, 5), "E6": dt.date(1990, 5, 5), "E7": dt.date(1990, 5, 5), "E8": None, "E9": None}
    name_df = spark.createDataFrame(names, "EMPLID string, NAME_TYPE string, FIRST_NAME string, LAST_NAME string")
    person_df = spark.createDataFrame(list(born.items()), "EMPLID string, BIRTHDATE date")
    got = {(r["EMPLID_A"], r["EMPLID_B"]): (r["FIRST_NAME_NORM"], r["LAST_NAME_NORM"], r["BIRTHDATE"])
           for r in duplicate_people(name_df, person_df).collect()}
    want = {}
    primary = [(e, _norm(f), _norm(ln)) for e, t, f, ln in names if t == "PRI"]
    for (a, fa, la), (b, fb, lb) in itertools.product(primary, primary):
        if a < b and fa is not None and la is not None and (fa, la) == (fb, lb) and born[a] and born[a] == born[b]:
            best = want.get((a, b))
            if best is None or (la, fa) < (best[1], best[0]):
                want[(a, b)] = (fa, la, born[a])
    assert got == want
    assert ("E1", "E2") in got and ("E1", "E3") not in got and ("E8", "E9") not in got
