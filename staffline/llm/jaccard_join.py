"""Groups of near-duplicate documents by the Jaccard similarity of their word shingles.

Two sets can only be similar enough if the first few shingles of each, in one
global order from rare to common, have something in common.  A rare shingle is
indexed on its own.  Common ones, which say little, are indexed as pairs, for
which the prefix is extended until enough pairs are sure to survive any allowed
difference.  Sets that share an index entry are then compared in full.

The order comes from counts over the whole corpus.  Only the commonest shingles
need an explicit place in it, and there are few of those by their definition,
so every task can hold the list.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.llm.common import partitions, read_table, stored
from staffline.llm.components import connect_groups
from staffline.llm.shingles import mix
from staffline.llm.shingle_sets import (
    HELD, HIGH, PACKED, by_shard, distinct_sets, groups_by_entry, shard_codes, shingle_profiles, texts_of, unpack)

SIMILAR_PERCENT = 80

# The order lists at most this many shingles, the most common ones.  All others are rare.
COMMON_SHINGLES = 1 << 21

# A shingle in fewer sets than this is rare in any case.
MIN_COMMON = 3


def _common_shingles(docs: DataFrame, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted codes of the common shingles, and how common each is (on a logarithmic scale)."""
    def count(batches):
        held, size, found = [], 0, {}

        def flush():
            codes = np.sort(np.concatenate(held))
            starts = np.flatnonzero(np.append(True, codes[1:] != codes[:-1]))
            return by_shard(codes[starts], np.diff(np.append(starts, len(codes))).astype(np.uint32))

        for batch in batches:
            for _, shingles in distinct_sets(batch, found):
                held.append(shard_codes(shingles, shards))
                size += len(held[-1])
                if size > HELD:
                    yield flush()
                    held, size, found = [], 0, {}
        if held:
            yield flush()

    def common(table: pa.Table) -> pa.Table:
        codes, counts = unpack(table, np.uint32)
        order = np.argsort(codes, kind="stable")
        codes, counts = codes[order], counts[order]
        starts = np.flatnonzero(np.append(True, codes[1:] != codes[:-1]))
        sums = np.add.reduceat(counts.astype(np.int64), starts)
        keep = sums >= MIN_COMMON
        levels = (4 * np.log2(sums[keep])).astype(np.uint8)
        return pa.table({"shard": table.column("shard")[:1], "codes": pa.array([codes[starts][keep].tobytes()], pa.binary()),
                         "values": pa.array([levels.tobytes()], pa.binary())})

    def spread(batches):
        for batch in batches:
            for levels in batch.column("values"):
                sizes = np.bincount(np.frombuffer(levels.as_py(), np.uint8), minlength=256)
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(256)), pa.array(sizes)], ["level", "n"])

    counted = stored(docs.select("text").mapInArrow(count, PACKED).groupBy("shard").applyInArrow(common, PACKED))
    sizes = dict(counted.mapInArrow(spread, "level long, n long").groupBy("level").agg(F.sum("n")).collect())
    lowest, left = 256, COMMON_SHINGLES
    while lowest > 1 and sizes.get(lowest - 1, 0) <= left:
        lowest -= 1
        left -= sizes.get(lowest, 0)

    def most_common(batches):
        for batch in batches:
            for row in batch.to_pylist():
                keep = np.frombuffer(row["values"], np.uint8) >= lowest
                codes = np.frombuffer(row["codes"], np.uint32)[keep].astype(np.uint64) | np.uint64(row["shard"]) << HIGH
                yield by_shard(codes, np.frombuffer(row["values"], np.uint8)[keep])

    rows = sorted(counted.mapInArrow(most_common, PACKED).collect(), key=lambda row: row["shard"])
    codes = [np.frombuffer(r["codes"], np.uint32).astype(np.uint64) | np.uint64(r["shard"]) << HIGH for r in rows]
    levels = [np.frombuffer(r["values"], np.uint8) for r in rows]
    return (np.concatenate(codes), np.concatenate(levels)) if rows else (np.empty(0, np.uint64), np.empty(0, np.uint8))


def index_entries(shingles: np.ndarray, levels: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The entries under which a set is indexed, and how many shingles a set must lack to have none before each.

    ``levels`` says how common each of the sorted ``shingles`` is, 0 for rare
    ones.  Any two sets at least ``percent`` (over 50) similar, but not equal,
    get an entry in common: a similar set lacks at most ``missing`` of these
    shingles.  Each missing one spoils one single entry, or one of the pairs
    that its class has beyond the first shingle, and there is one entry more
    than that.  Pairs are formed within classes of shingles, so that their
    number stays in proportion to the set.  The number of classes depends on
    the size of the set, so each set is indexed for its own size band and for
    the next, where it meets larger ones.
    """
    n = len(shingles)
    missing = (100 - percent) * n // 100
    rare = shingles[levels == 0][: missing + 1]
    wanted = missing + 1 - len(rare)
    if not wanted:
        return rare, np.arange(len(rare))
    common = np.flatnonzero(levels)
    common = shingles[common[np.argsort(levels[common], kind="stable")]]
    ratio = 100 / percent
    band = int(np.log(n) / np.log(ratio))
    out = [rare]
    for at in (band, band + 1):
        classes = mix(common) % np.uint64(max(1, int(ratio ** (at - 1) / 4)))
        order = np.argsort(classes, kind="stable")
        later = np.zeros(len(common), bool)
        later[order[1:]] = classes[order[1:]] == classes[order[:-1]]
        end = int(np.searchsorted(np.cumsum(later), wanted)) + 1
        order = order[order < end]
        kinds, picked = classes[order], common[order]
        for gap in range(1, len(picked)):
            same = kinds[gap:] == kinds[:-gap]
            if not same.any():
                break
            first, second = picked[:-gap][same], picked[gap:][same]
            out.append(mix(mix(first + np.uint64(at)) + second))
    entries = np.concatenate(out)
    return entries, np.minimum(np.arange(len(entries)), len(rare))


def candidate_groups(docs: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """``(bucket, member, lacks)``: the sets, by ``set_key``, that share an index entry."""
    shards = 4 * partitions(docs.sparkSession)
    common = docs.sparkSession.sparkContext.broadcast(_common_shingles(docs, shards))

    def entries(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        codes, levels = common.value
        own = shard_codes(shingles, shards)
        at = np.minimum(np.searchsorted(codes, own), len(codes) - 1)
        known = np.where(codes[at] == own, levels[at], 0) if len(codes) else np.zeros(len(own), np.uint8)
        return index_entries(shingles, known, percent)

    return groups_by_entry(docs, entries)


def near_duplicate_classes(docs: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Each row's near-duplicate class: ``(doc_id, n_shingles, component_id, copies)``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    ``component_id`` is the smallest ``doc_id`` that links reach, ``copies`` the
    number of rows with the same set of shingles.  A text without words (or no
    text) is linked with nothing.  Repeated rows are copies of each other; rows
    without a ``doc_id`` take part and get the component of the rest.
    """
    profiles = stored(shingle_profiles(docs))
    sets = stored(profiles.where("set_key IS NOT NULL").groupBy("set_key").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies")))
    groups = stored(candidate_groups(docs, percent))
    texts = stored(texts_of(docs, groups.select(F.col("member").alias("set_key")).distinct()))
    roots = connect_groups(groups, sets.select(F.col("set_key").alias("member"), "copies"), texts, percent)
    rooted = sets.join(roots, F.col("set_key") == F.col("node"), "left").select(
        "set_key", "first_id", "copies", F.coalesce("root", "set_key").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(smallest, "root").select("set_key", "component_id", "copies")
    linked = profiles.where("set_key IS NOT NULL").join(named, "set_key")
    alone = profiles.where("set_key IS NULL").withColumns({"component_id": F.col("doc_id"), "copies": F.lit(1).cast("long")})
    columns = ["doc_id", "n_shingles", "component_id", "copies"]
    return linked.select(columns).union(alone.select(columns))


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(read_table(spark, folder, "documents"))
