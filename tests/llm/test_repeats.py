"""Repeated passages, shared openings and collocations against plain computations on small texts, all made up for the tests."""

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from staffline.llm import phrases, prefix_trie, repeats

DOCS = "doc_id long, lang string, text string, n_spans string"
TURNS = "conv_id long, turn long, role string, text string"


def words(random_, n, vocabulary=3000):
    return " ".join(f"w{random_.randrange(vocabulary)}é" for _ in range(n))


def repeated_texts():
    r = random.Random(5)
    shared, other = words(r, 90), words(r, 70)
    texts = [words(r, 40) + shared + words(r, 40), words(r, 3) + shared, shared[:450] + words(r, 9) + other, other, other,
             shared[7:] + "x" + shared, "ab" * 700, "ba" * 300, " " * 1500, "", None, "short", words(r, 400)]
    edited = [shared[:k * 30] + "#" + shared[k * 30:] for k in range(1, 20)]
    return texts + edited


def plain_removal(texts, length):
    """``(n_bytes, n_removed, n_spans, kept)`` from a dictionary of all windows."""
    raws = [(t or "").encode() for t in texts]
    seen = Counter(raw[i:i + length] for raw in raws for i in range(len(raw) - length + 1))
    out = []
    for raw in raws:
        gone = np.zeros(len(raw) + 1, bool)
        for i in range(len(raw) - length + 1):
            if seen[raw[i:i + length]] > 1:
                gone[i:i + length] = True
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        out.append((len(raw), len(raw) - len(kept), int((np.diff(np.append(0, gone.astype(int))) == 1).sum()), kept))
    return out


def test_repeated_passages_equal_a_search_of_all_windows(spark):
    texts = repeated_texts()
    docs = spark.createDataFrame([(i, None, t, "clash") for i, t in enumerate(texts)], DOCS)
    rows = sorted(repeats.drop_repeats(docs).collect(), key=lambda r: r.doc_id)
    assert [(r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows] == plain_removal(texts, 400)


def test_frequent_anchors_give_the_same_spans_without_sorting(spark):
    rows = [(str(i).encode(), t or "") for i, t in enumerate(repeated_texts())]
    texts = spark.createDataFrame(rows, "doc binary, text string")

    def covered(limit):
        found = repeats.repeated_spans(texts, 400, sorted_contexts=limit).collect()
        return {bytes(r.doc): {b for s in r.spans for b in range(s.start, s.end)} for r in found}

    assert covered(1) == covered(20_000)


def test_repeats_among_rows_without_an_id_and_in_an_empty_table(spark):
    text = words(random.Random(1), 100)
    docs = spark.createDataFrame([(None, None, text, None), (None, None, text, None), (3, None, None, None)], DOCS)
    rows = repeats.drop_repeats(docs).collect()
    assert sorted((r.n_bytes, r.n_removed) for r in rows) == [(0, 0), (len(text.encode()),) * 2, (len(text.encode()),) * 2]
    assert repeats.drop_repeats(docs.limit(0)).count() == 0


def test_common_prefix_intervals_come_inside_out():
    strings = ["aab", "aabc", "aac", "b", "ba"]
    common = [repeats._common(a.encode(), b.encode()) for a, b in zip(strings, strings[1:])]
    assert list(repeats.common_prefix_intervals(common)) == [(3, 0, 1), (2, 0, 2), (1, 3, 4), (0, 0, 4)]


def plain_trie(rows):
    """All rows of the trie, from lists of members per sequence of turns."""
    members, ends, children, below = defaultdict(list), defaultdict(list), Counter(), defaultdict(lambda: [0, 0])
    for conv, turns in rows.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
        ends[tuple(turns)].append(conv)
    children.update(p[:-1] for p in members if p)
    for path, who in members.items():
        for depth in range(len(path) + 1):
            below[path[:depth]][0] += path not in children
            below[path[:depth]][1] += (len(who) - 1) * len(path[-1][1]) if path else 0
    return sorted((min(who), len(p), min(members[p[:-1]]) if p else -1, len(who), children[p], *below[p],
                   hashlib.sha256(",".join(map(str, sorted(ends[p]))).encode()).hexdigest()) for p, who in members.items())


def trie_rows(df):
    return sorted(tuple(-1 if v is None else v for v in r) for r in df.collect())


@pytest.fixture(scope="module")
def conversations():
    """Made-up chats: many share openings, one is repeated often, some turns lack a number, a role or a text."""
    r, rows = random.Random(3), []
    for conv in range(300):
        if conv % 3 == 0:
            rows += [(conv, t, "user", "again") for t in range(3)]
        else:
            rows += [(conv, t if t else None, r.choice(["user", "assistant", None]), r.choice(["yes", "no", "", None])) for t in range(r.randrange(1, 7))]
    return rows + [(7, 1, "user", "twice"), (7, 1, "user", "twice"), (None, 1, "user", "lost")]


def ordered_turns(rows):
    by_conv = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            by_conv[conv].append((-1 if turn is None else turn, role or "", text or ""))
    return {c: [t[1:] for t in sorted(turns)] for c, turns in by_conv.items()}


def test_prefix_trie_equals_lists_of_members(spark, conversations):
    turns = spark.createDataFrame(conversations, TURNS)
    assert trie_rows(prefix_trie.prefix_nodes(prefix_trie.numbered_turns(turns))) == plain_trie(ordered_turns(conversations))


def test_conversations_open_with_turns_of_the_first_of_their_hundred(spark, conversations):
    own = ordered_turns(conversations)
    opened = {c: own.get(c - c % 100, [])[:zlib.crc32(str(c).encode()) % 6] + t[zlib.crc32(str(c).encode()) % 6:] for c, t in own.items()}
    turns = spark.createDataFrame(conversations, TURNS)
    assert trie_rows(prefix_trie.prefix_nodes(prefix_trie.shared_openings(turns))) == plain_trie(opened)
    assert prefix_trie.prefix_nodes(prefix_trie.shared_openings(turns.limit(0))).count() == 0


def test_closing_parentheses_delimit_subtrees():
    depths = np.array([0, 1, 2, 2, 1, 2, 3])
    tree = prefix_trie.Parentheses(depths)
    assert tree.ends.tolist() == [7, 4, 3, 4, 7, 7, 7]
    assert tree.leaves().tolist() == [3, 2, 1, 1, 1, 1, 1]
    assert tree.sums(np.arange(7)).tolist() == [21, 6, 2, 3, 15, 11, 6]


def plain_collocations(rows, least, cover=50):
    counts, out = defaultdict(Counter), []
    for lang, text in rows:
        plain = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", plain):
            found = re.findall(r"[^\x20\x09]+", piece)
            counts[lang or "und"].update(tuple(found[i:i + k]) for k in (1, 2, 3) for i in range(len(found) - k + 1))
    for lang, f in counts.items():
        some = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inner = {q for p, a in some.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= cover * some[q]}
        total = sum(a for p, a in f.items() if len(p) == 1)
        rows = []
        for phrase in some.keys() - inner:
            a = some[phrase]
            score, cut = min((1_000_000 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase)))
            rows.append((-score, -a, " ".join(phrase).encode(), f[phrase[:cut]], f[phrase[cut:]]))
        out += [(lang, i, p.decode(), -a, left, right, total, -score) for i, (score, a, p, left, right) in enumerate(sorted(rows), 1)]
    return sorted(out)


def test_collocations_equal_plain_counts(spark, monkeypatch):
    r = random.Random(2)
    rows = [(r.choice(["en", "es", None, "und"]), "".join(
        r.choice(["The", "the", "cat", "ça", "sat", "mat", "on", "\x01"]) + r.choice([" ", "  ", "\t", ". ", ",", "\n", " \r"]) for _ in range(60))) for _ in range(80)]
    rows += [("en", None), ("en", ""), ("fr", " .,\n"), ("en", "x" * 5000 + " cat")] + [("en", "rare pair")] * 4
    docs = spark.createDataFrame([(i, lang, text, None) for i, (lang, text) in enumerate(rows)], DOCS)
    assert sorted(map(tuple, phrases.collocations(docs, least=5).collect())) == plain_collocations(rows, 5)
    monkeypatch.setattr(phrases, "TRIE_PHRASES", 100)
    assert sorted(map(tuple, phrases.collocations(docs, least=5).collect())) == plain_collocations(rows, 5)
    assert phrases.collocations(docs.where(F.lit(False))).count() == 0


def test_double_array_trie_finds_exactly_its_strings():
    r = random.Random(4)
    strings = sorted({"".join(r.choice("abcxyzé ") for _ in range(r.randrange(1, 9))).strip().encode() or b"q" for _ in range(800)})
    trie = phrases.DoubleArrayTrie(pa.array(strings, pa.binary()))
    for number, string in enumerate(strings):
        assert trie.string[trie.walk(string)] == number
    ends = set(trie.ends.tolist())
    for _ in range(2000):
        probe = "".join(r.choice("abcxyzé ") for _ in range(r.randrange(1, 6))).encode()
        assert (trie.walk(probe) in ends) == (probe in strings)
