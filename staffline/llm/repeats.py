"""Passages that repeat, byte for byte, anywhere in a corpus.

Every window of ``length`` bytes names an anchor, the spot in it with the lowest hash, so equal windows have equal
anchors at equal places.  An anchor's context is all the text that its windows cover.  Contexts that occur twice
repeat as a whole.  Others that share an anchor are sorted by the text from the anchor on, which gives a suffix array.
A stack scan of its common prefixes lists the intervals of suffixes with a longer prefix in common; within each, the text to
the left tells how far the repeat extends there, and which members it belongs to.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staffline.llm.common import partitions, read_table, written
from staffline.llm.shingles import mix

LENGTH = 400
_ANCHOR = 32

# Texts are searched in stretches of this many windows; a place within one fits into 24 bits.
_STRETCH = 1 << 20
_PLACE = np.uint64((1 << 24) - 1)
_BASE = 0xA0761D6478BD642F

# An anchor with more contexts than this is resolved by counting its windows, which spreads over all tasks.
SORTED_CONTEXTS = 20_000


def _anchors(raw: bytes, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """``(place, first, last, key)`` of the anchors: where each is, the first and last window that name it, and its hash."""
    width = length - _ANCHOR + 1
    up, down = (np.full(min(len(raw), _STRETCH + length) + 1, b, np.uint64) for b in (_BASE, pow(_BASE, -1, 1 << 64)))
    up[0] = down[0] = 1
    up, down = np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)
    for start in range(0, len(raw) - length + 1, _STRETCH):
        chars = np.frombuffer(raw, np.uint8, min(len(raw) - start, _STRETCH + length - 1), start)
        sums = np.append(np.uint64(0), np.cumsum((chars + np.uint64(1)) * up[:len(chars)], dtype=np.uint64))
        hashes = mix((sums[_ANCHOR:] - sums[:-_ANCHOR]) * down[:len(sums) - _ANCHOR])
        n = len(hashes)
        # The lowest hash, the first of several, of every window: from its part in one block and its part in the next.
        ranks = np.full(-(-n // width) * width, ~np.uint64(0))
        ranks[:n] = (hashes & ~_PLACE) | np.arange(n, dtype=np.uint64)
        blocks = ranks.reshape(-1, width)
        head = np.minimum.accumulate(blocks, axis=1).reshape(-1)
        tail = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
        places = (np.minimum(tail[:n - width + 1], head[width - 1:n]) & _PLACE).astype(np.int64)
        first = np.append(0, np.flatnonzero(np.diff(places)) + 1)
        last = np.append(first[1:] - 1, len(places) - 1)
        places = places[first]
        yield places + start, first + start, last + start, hashes[places].view(np.int64)


def _contexts(length: int):
    def find(batches):
        for batch in batches:
            for doc, text in zip(batch.column("doc").to_pylist(), batch.column("text").to_pylist(), strict=True):
                raw = text.encode()
                for place, first, last, key in _anchors(raw, length):
                    prints = [hashlib.blake2b(raw[a:b + length], digest_size=16).digest() for a, b in zip(first.tolist(), last.tolist(), strict=True)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([doc] * len(prints), pa.binary()), *map(pa.array, (place, first, last + length, key)), pa.array(prints, pa.binary())],
                        ["doc", "place", "start", "end", "key", "print"])
    return find


def _packed(batches):
    """The texts in UTF-8, compressed for the shuffle to come, with their sizes."""
    for batch in batches:
        raws = [text.encode() for text in batch.column("text").to_pylist()]
        rest = [name for name in batch.schema.names if name != "text"]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(name) for name in rest), pa.array([len(raw) for raw in raws], pa.int64()),
             pa.array([pa.compress(raw, "zstd", asbytes=True) for raw in raws], pa.binary())], [*rest, "size", "packed"])


def _unpacked(batch: pa.RecordBatch) -> list[bytes]:
    return [pa.decompress(packed, size, "zstd", asbytes=True) for size, packed in zip(
        batch.column("size").to_pylist(), batch.column("packed").to_pylist(), strict=True)]


def _cut_out(batches):
    """The text of the wanted contexts, before and from the anchor on."""
    for batch in batches:
        out = []
        for raw, wanted in zip(_unpacked(batch), batch.column("wanted").to_pylist(), strict=True):
            out += [{"key": w["key"], "print": w["print"], "n": w["n"], "kinds": w["kinds"], "before": raw[w["start"]:w["place"]],
                     "after": raw[w["place"]:w["end"]]} for w in wanted]
        yield pa.RecordBatch.from_pylist(out, pa.schema([
            ("key", pa.int64()), ("print", pa.binary()), ("n", pa.int64()), ("kinds", pa.int64()), ("before", pa.binary()), ("after", pa.binary())]))


def _common(a: bytes, b: bytes) -> int:
    """The length of the common prefix."""
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n
    return int((np.frombuffer(a, np.uint8, n) != np.frombuffer(b, np.uint8, n)).argmax())


def common_prefix_intervals(common: list[int]) -> Iterator[tuple[int, int, int]]:
    """``(depth, first, last)`` of the intervals of a sorted list of strings that share a longer prefix than their neighbours.

    ``common[i]`` is the length that strings ``i`` and ``i + 1`` share.  Inner intervals come before those around them.
    """
    open_ = []
    for i, depth in enumerate([*common, -1]):
        first = i
        while open_ and open_[-1][0] > depth:
            deeper, first = open_.pop()
            yield deeper, first, i
        if depth >= 0 and (not open_ or open_[-1][0] < depth):
            open_.append((depth, first))


def repeats_around(before: list[bytes], after: list[bytes], length: int) -> list[list[tuple[int, int]]]:
    """Per context, ``(left, right)`` of each stretch around its anchor that another context also has.

    ``after`` must be sorted.  Only stretches of at least ``length`` bytes count, and none lies within another.
    """
    n = len(before)
    mirrored = [b[::-1] for b in before]
    order = sorted(range(n), key=mirrored.__getitem__)
    rank = np.empty(n, np.int64)
    rank[order] = np.arange(n)
    # Lowest common length over 1, 2, 4, ... neighbours in the order of the text to the left.
    lows = [np.array([_common(mirrored[a], mirrored[b]) for a, b in zip(order, order[1:])], np.int64)]
    while len(lows[-1]) > 1 << len(lows) - 1:
        lows.append(np.minimum(lows[-1][:-(1 << len(lows) - 1)], lows[-1][1 << len(lows) - 1:]))
    out, best, most = [[] for _ in range(n)], np.full(n, -1), int(lows[0].max(initial=0))
    for right, first, last in common_prefix_intervals([_common(a, b) for a, b in zip(after, after[1:])]):
        if right + most < length:
            continue
        members = first + np.argsort(rank[first:last + 1])
        low, high = rank[members[:-1]], rank[members[1:]]
        level = np.frexp((high - low).astype(float))[1] - 1
        shared = np.empty(len(low), np.int64)
        for k in np.unique(level):
            at = level == k
            shared[at] = np.minimum(lows[k][low[at]], lows[k][high[at] - (1 << int(k))])
        left = np.maximum(np.append(-1, shared), np.append(shared, -1))
        longer = (left + right >= length) & (left > best[members])
        for i, reach in zip(members[longer].tolist(), left[longer].tolist(), strict=True):
            out[i].append((reach, right))
            best[i] = reach
    return out


_FOUND = "key long, print binary, spans array<struct<left: long, right: long>>"
_FOUND_ARROW = pa.schema([("key", pa.int64()), ("print", pa.binary()), ("spans", pa.list_(pa.struct([("left", pa.int64()), ("right", pa.int64())])))])


def _shared_parts(length: int):
    """Repeats between the contexts of each anchor, which arrive sorted by anchor and by the text after it."""
    def resolve(group):
        found = repeats_around([r["before"] for r in group], [r["after"] for r in group], length)
        return [{"key": r["key"], "print": r["print"], "spans": [{"left": a, "right": b} for a, b in spans]}
                for r, spans in zip(group, found, strict=True) if spans]

    def find(batches):
        group = []
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if group and group[0]["key"] != row["key"]:
                    out += resolve(group)
                    group = []
                group.append(row)
            yield pa.RecordBatch.from_pylist(out, _FOUND_ARROW)
        yield pa.RecordBatch.from_pylist(resolve(group) if group else [], _FOUND_ARROW)
    return find


def _windows(length: int):
    """Every window of every context, by its hash."""
    def find(batches):
        for batch in batches:
            for row in batch.to_pylist():
                text, place = row["before"] + row["after"], len(row["before"])
                hashes = [hashlib.blake2b(text[i:i + length], digest_size=16).digest() for i in range(len(text) - length + 1)]
                n = len(hashes)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["key"]] * n), pa.array([row["print"]] * n, pa.binary()), pa.array([row["n"]] * n),
                     pa.array(place - np.arange(n)), pa.array(hashes, pa.binary())], ["key", "print", "n", "left", "window"])
    return find


def repeated_spans(texts: DataFrame, length: int = LENGTH, sorted_contexts: int = SORTED_CONTEXTS) -> DataFrame:
    """``(doc, spans)``: per text, its stretches ``(start, end)`` of at least ``length`` bytes that also start elsewhere.

    ``texts`` has the columns ``doc`` (binary) and ``text``, without missing values.  Stretches can overlap; together they
    cover every byte of every repeat.  Texts without any are left out.
    """
    shards = partitions(texts.sparkSession)
    places = written(texts.mapInArrow(_contexts(length), "doc binary, place long, start long, end long, key long, print binary"), "anchors")
    contexts = places.groupBy("key", "print").agg(F.count("*").alias("n"), F.min(F.struct("doc", "place", "start", "end")).alias("sample"))
    kinds = contexts.groupBy("key").agg(F.count("*").alias("kinds"), F.max("n").alias("most")).where("kinds > 1 OR most > 1")
    # What occurs once, and shares its anchor with nothing else, is most of the text and needs no further look.
    contexts = written(contexts.join(kinds.drop("most"), "key"), "contexts")
    wanted = contexts.where("kinds > 1").select("sample.doc", F.struct("key", "print", "n", "kinds", "sample.place", "sample.start", "sample.end").alias("w"))
    wanted = wanted.groupBy("doc").agg(F.collect_list("w").alias("wanted"))
    packed = texts.mapInArrow(_packed, "doc binary, size long, packed binary")
    cut = written(packed.join(wanted, "doc").select("size", "packed", "wanted").mapInArrow(
        _cut_out, "key long, print binary, n long, kinds long, before binary, after binary"), "cuts")
    few = cut.where(F.col("kinds") <= sorted_contexts).repartition(shards, "key").sortWithinPartitions("key", "after")
    found = few.mapInArrow(_shared_parts(length), _FOUND)
    windows = cut.where(F.col("kinds") > sorted_contexts).mapInArrow(_windows(length), "key long, print binary, n long, left long, window binary")
    repeated = windows.groupBy("window").agg(F.sum("n").alias("total")).where("total > 1")
    counted = windows.join(repeated, "window").groupBy("key", "print").agg(F.collect_list(F.struct("left", (F.lit(length) - F.col("left")).alias("right"))).alias("spans"))
    parts = found.union(counted).select("key", "print", "spans")
    whole = contexts.where("n > 1").select("key", "print", F.lit(None).cast("array<struct<left: long, right: long>>").alias("spans"))
    # A context that occurs twice repeats as a whole, whatever parts of it occur elsewhere.
    repeats = whole.union(parts.join(whole.select("key", "print"), ["key", "print"], "left_anti"))
    spans = F.coalesce(F.transform("spans", lambda s: F.struct((F.col("place") - s["left"]).alias("start"), (F.col("place") + s["right"]).alias("end"))),
                       F.array(F.struct("start", "end")))
    return places.join(repeats, ["key", "print"]).select("doc", spans.alias("spans")).groupBy("doc").agg(F.flatten(F.collect_list("spans")).alias("spans"))


def _without(batches):
    for batch in batches:
        kept, sizes, removed, runs = [], [], [], []
        for raw, spans in zip(_unpacked(batch), batch.column("spans").to_pylist(), strict=True):
            parts, at, count = [], 0, 0
            end = -1
            for span in sorted(spans or (), key=lambda s: s["start"]):
                if span["start"] > end:
                    parts.append(raw[at:span["start"]])
                    count += 1
                end = at = max(end, span["end"])
            kept.append(b"".join([*parts, raw[at:]]))
            sizes.append(len(raw))
            removed.append(len(raw) - len(kept[-1]))
            runs.append(count)
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), pa.array(kept, pa.binary()), *(pa.array(x, pa.int64()) for x in (sizes, removed, runs))],
            ["row", "kept", "n_bytes", "n_removed", "n_spans"])


def drop_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with their text in UTF-8 as ``kept``, without any byte of a passage that also starts elsewhere.

    Passages have at least ``length`` bytes, lie within one document and may repeat in the same one; all their
    occurrences go.  Adds ``n_bytes`` (before), ``n_removed`` and ``n_spans``, the stretches removed; columns of these names
    and ``text`` are replaced.  A missing text counts as empty.  Equal rows are copies of each other.  No row is lost.
    """
    text = F.coalesce("text", F.lit(""))
    key = F.unhex(F.md5(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":"), text).cast("binary")))
    spans = repeated_spans(docs.select(key.alias("doc"), text.alias("text")), length)
    added = ("text", "kept", "n_bytes", "n_removed", "n_spans")
    kept = [c for c in docs.columns if c not in added]
    rows = docs.select(key.alias("doc"), F.struct(*(F.col(f"`{c}`") for c in kept)).alias("row"), text.alias("text"))
    fields = T.StructType(rows.schema.fields[:2]).add("size", "long").add("packed", "binary")
    rows = rows.mapInArrow(_packed, fields).join(spans, "doc", "left").select("row", "size", "packed", "spans")
    schema = T.StructType([rows.schema["row"]]).add("kept", "binary").add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long")
    return rows.mapInArrow(_without, schema).select("row.*", *added[1:])


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats elsewhere, and a digest of what is left."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return drop_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
