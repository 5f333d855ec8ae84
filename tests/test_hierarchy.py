"""Reporting lines with cycles, self-references and unknown managers (made-up ids)."""

from staffline.operators.hierarchy import chain_depth, managed_people, subtree_sizes


def _brute(links):
    manager = dict(links)
    depth, top = {}, {}
    for person in manager:
        seen, cur, steps = set(), person, 0
        while manager.get(cur) is not None and cur not in seen:
            seen.add(cur)
            cur, steps = manager[cur], steps + 1
        if manager.get(cur) is None:
            depth[person], top[person] = steps, cur
        else:
            depth[person], top[person] = None, None
    size = {}
    for person in manager:
        if depth[person] is None:
            continue
        cur = manager[person]
        while cur is not None:
            size[cur] = size.get(cur, 0) + 1
            cur = manager[cur]
    return depth, top, size


def test_depth_top_and_size_match_a_walk(spark, tmp_path):
    raw = [("A", " "), ("B", "A"), ("C", "B"), ("D", "C"), ("E", "A"), ("F", "F"),  # F is their own manager
           ("G", "H"), ("H", "G"), ("I", "G"),  # G and H form a cycle, I hangs below it
           ("J", "ZZ"), ("K", "J"), ("L", None)]
    people = spark.createDataFrame(raw, "EMPLID string, SUPERVISOR_ID string")
    links = managed_people(people)
    link_rows = {r["EMPLID"]: r["MANAGER"] for r in links.collect()}
    depth, top, size = _brute(link_rows)
    got = {r["EMPLID"]: (r["depth"], r["top_emplid"]) for r in chain_depth(spark, links, str(tmp_path / "d")).collect()}
    assert got == {p: (depth[p], top[p]) for p in link_rows}
    depths = chain_depth(spark, links, str(tmp_path / "d2"))
    sizes = {r["EMPLID"]: r["org_size"] for r in subtree_sizes(spark, links, depths, str(tmp_path / "s")).collect()}
    assert sizes == size
    assert got["I"] == (None, None) and "G" not in sizes


def test_long_chain_resolves_in_few_rounds(spark, tmp_path):
    raw = [(f"P{i:03d}", f"P{i - 1:03d}" if i else None) for i in range(200)]
    links = managed_people(spark.createDataFrame(raw, "EMPLID string, SUPERVISOR_ID string"))
    got = {r["EMPLID"]: r["depth"] for r in chain_depth(spark, links, str(tmp_path / "c")).collect()}
    assert got["P199"] == 199 and got["P000"] == 0
