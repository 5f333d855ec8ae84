"""Near-duplicate classes, repeated paragraphs and repeated lines against brute force, on texts made up for the tests."""

import random
from collections import Counter

import numpy as np
import pytest

from staffline.llm.components import components
from staffline.llm.jaccard_join import index_entries, near_duplicate_classes
from staffline.llm.line_dedup import PerfectHash, drop_repeated_lines
from staffline.llm.shingles import mix, shingle_sets

DOCS = "doc_id long, text string, n_lines string"


def words(rng, n):
    return ["".join(rng.choices("abcdefgh", k=4)) for _ in range(n)]


def family(rng, size, copies, edits):
    """A text and copies of it, each with up to ``edits`` words replaced."""
    base = words(rng, size)
    for _ in range(copies):
        own = list(base)
        for at in rng.sample(range(size), rng.randint(0, edits)):
            own[at] = words(rng, 1)[0]
        yield " ".join(own)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    texts = [t for size, copies, edits in ((60, 30, 4), (200, 12, 12), (9, 6, 1), (5, 4, 1)) for t in family(rng, size, copies, edits)]
    texts += [None, "", " \t", "one", "ONE\n", "one two", texts[0].upper(), texts[0], "x" * 200_000, " ".join(words(rng, 30_000))]
    rows = [(7 * i % 101, text, "clash") for i, text in enumerate(texts)]
    return [*rows, rows[3], (None, texts[1], None)]


def shingles(text):
    own = (text or "").lower().split()
    return {tuple(own[i : i + 5]) for i in range(max(1, len(own) - 4))} if own else set()


def groups(sets):
    """The smallest position that links reach, for each set."""
    root = list(range(len(sets)))
    for _ in sets:
        before = list(root)
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
        if root == before:
            return root


def test_classes_equal_those_of_all_pairs(spark, rows):
    sets = [shingles(text) for _, text, _ in rows]
    members = {}
    for (doc, _, _), root in zip(rows, groups(sets), strict=True):
        members.setdefault(root, []).append(doc)
    least = {root: min(d for d in docs if d is not None) if docs != [None] else None for root, docs in members.items()}
    want = Counter((doc, len(s), least[root]) for (doc, _, _), s, root in zip(rows, sets, groups(sets), strict=True))
    found = near_duplicate_classes(spark.createDataFrame(rows, DOCS)).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in found) == want


@pytest.mark.parametrize("common", [0.0, 0.7, 1.0])
def test_similar_sets_share_an_entry_however_common_their_shingles(common):
    rng = np.random.default_rng(3)
    for _ in range(300):
        n = int(rng.integers(4, 120))
        a = np.sort(mix(rng.integers(0, 1 << 62, n).astype(np.uint64)))
        keep = np.sort(rng.permutation(a)[: -(-8 * n // 10)])
        level = lambda s: np.where(mix(s) % np.uint64(100) < np.uint64(int(common * 100)), 1 + mix(s) % np.uint64(9), np.uint64(0)).astype(np.uint8)
        if len(keep) < n:
            assert np.intersect1d(index_entries(a, level(a), 80)[0], index_entries(keep, level(keep), 80)[0]).size


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (100, 101)], "a long, b long")
    assert {r.node: r.root for r in components(links).collect()} == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_hashes_ignore_case_and_kind_of_space():
    first, second, empty, none = shingle_sets(["A  b\tc d e", "a b c\nD e ", "\x0b", None])
    assert (first == second).all() and len(first) == 1 and not len(empty) and not len(none)


def test_lines_stay_in_the_smallest_document_only(spark):
    docs = [(2, "A shared line\nown line two\n a SHARED line\t", "x"), (1, "a shared line\na shared line\nshort", "x"), (3, "short\n\n", None),
            (None, "a shared line\nonly without id", "x"), (4, None, "x"), (5, "", "x")]
    found = drop_repeated_lines(spark.createDataFrame([*docs, docs[0]], DOCS)).collect()
    want = [(2, "own line two", 3, 2)] * 2 + [(1, docs[1][1], 3, 0), (3, "short\n\n", 3, 0), (None, "only without id", 2, 1), (4, "", 1, 0), (5, "", 1, 0)]
    assert Counter((r.doc_id, r.text, r.n_lines, r.n_dropped) for r in found) == Counter(want)


def test_perfect_hash_gives_each_key_a_slot_of_its_own():
    keys = mix(np.arange(5_000, dtype=np.uint64))
    index = PerfectHash.from_bytes(*PerfectHash.build(keys).to_bytes())
    assert sorted(index.slots(keys)) == list(range(5_000))
    assert index.slots(keys[:0]).size == 0 and (PerfectHash.build(keys[:0]).slots(keys[:3]) == -1).all()
