"""Sets of word shingles as rows: naming them, grouping those that may be similar, and comparing them.

Between tasks, hashes travel as packed arrays, one row per task and shard.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staffline.llm.common import partitions
from staffline.llm.shingles import jaccard_at_least, mix, shingle_sets

# Index entries gathered by a task before it hands them on.
HELD = 2_000_000

SKETCH_BITS = 2_048

# An index entry's set, and the share of the set's shingles that a similar set
# without any earlier entry must lack, in parts of LACK_SCALE.
OWNER = np.dtype([("key", np.int64), ("lacks", np.uint8)])
LACK_SCALE = 500

LOW = np.uint64(0xFFFFFFFF)
HIGH = np.uint64(32)


def set_key(shingles: np.ndarray) -> int | None:
    """A 64-bit name for a set of shingles; None for the empty set."""
    if not len(shingles):
        return None
    return int(mix(np.array([mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))], np.uint64)).view(np.int64)[0])


def shard_codes(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Hashes with their shard in the upper half, so that sorted codes are grouped by shard."""
    return ((hashes >> HIGH) % np.uint64(shards)) << HIGH | (hashes & LOW)


def texts_in(batch: pa.RecordBatch, column: str = "text") -> Iterator[str | None]:
    """The texts of a batch one by one, so that they aren't all held twice."""
    return (value.as_py() for value in batch.column(column))


def distinct_sets(batch: pa.RecordBatch, found: dict[int, bool]) -> Iterator[tuple[int, np.ndarray]]:
    """The sets of a batch that this task has not yet met since ``found`` was emptied."""
    for shingles in shingle_sets(texts_in(batch)):
        key = set_key(shingles)
        if key is not None and key not in found:
            found[key] = True
            yield key, shingles


def by_shard(codes: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
    """Sorted codes and their values, one row per shard."""
    shard = (codes >> HIGH).astype(np.int64)
    starts = np.flatnonzero(np.append(True, shard[1:] != shard[:-1])) if len(codes) else np.empty(0, np.int64)
    ends = np.append(starts[1:], len(codes))
    low = (codes & LOW).astype(np.uint32)
    return pa.RecordBatch.from_arrays([
        pa.array(shard[starts]),
        pa.array([low[i:j].tobytes() for i, j in zip(starts, ends, strict=False)], pa.binary()),
        pa.array([values[i:j].tobytes() for i, j in zip(starts, ends, strict=False)], pa.binary()),
    ], ["shard", "codes", "values"])


PACKED = "shard long, codes binary, values binary"


def unpack(table: pa.Table, kind: type) -> tuple[np.ndarray, np.ndarray]:
    codes = np.frombuffer(b"".join(table.column("codes").to_pylist()), np.uint32)
    return codes, np.frombuffer(b"".join(table.column("values").to_pylist()), kind)


def shingle_profiles(docs: DataFrame) -> DataFrame:
    """``(doc_id, set_key, n_shingles)`` of each row of ``docs (doc_id, text)``."""

    def profile(batches):
        for batch in batches:
            sets = [(set_key(s), len(s)) for s in shingle_sets(texts_in(batch))]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array([k for k, _ in sets], pa.int64()), pa.array([n for _, n in sets], pa.int64()),
            ], ["doc_id", "set_key", "n_shingles"])

    schema = T.StructType([docs.schema["doc_id"], T.StructField("set_key", T.LongType()), T.StructField("n_shingles", T.LongType())])
    return docs.select("doc_id", "text").mapInArrow(profile, schema)


def groups_by_entry(texts: DataFrame, entries_of: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """``(bucket, member, lacks)``: groups of sets, by ``set_key``, that have an index entry in common.

    ``entries_of(shingles)`` gives the entries of a set, and for each the number of
    shingles that another set must lack to have none of the earlier ones.
    """
    shards = 4 * partitions(texts.sparkSession)

    def index(batches):
        held, owners, size, found = [], [], 0, {}

        for batch in batches:
            for key, shingles in distinct_sets(batch, found):
                entries, lacks = entries_of(shingles)
                held.append(shard_codes(entries, shards))
                owners.append(np.empty(len(entries), OWNER))
                owners[-1]["key"], owners[-1]["lacks"] = key, np.minimum(lacks * LACK_SCALE // len(shingles), 255)
                size += len(entries)
                if size > HELD // 2:
                    yield packed(held, owners)
                    held, owners, size, found = [], [], 0, {}
        if held:
            yield packed(held, owners)

    return groups_of(texts.select("text").mapInArrow(index, PACKED))


def packed(codes: list[np.ndarray], owners: list[np.ndarray]) -> pa.RecordBatch:
    """Index entries, as codes with their shard, and their owners, for :func:`groups_of`."""
    entries = np.concatenate(codes)
    order = np.argsort(entries)
    return by_shard(entries[order], np.concatenate(owners)[order])


def groups_of(entries: DataFrame) -> DataFrame:
    """``(bucket, member, lacks)``: the owners that have one of the packed index entries in common."""

    def meet(table: pa.Table) -> pa.Table:
        codes, owners = unpack(table, OWNER)
        order = np.lexsort((owners["lacks"], owners["key"], codes))
        codes, keys, lacks = codes[order], owners["key"][order], owners["lacks"][order]
        new = np.append(True, (codes[1:] != codes[:-1]) | (keys[1:] != keys[:-1]))
        codes, keys, lacks = codes[new], keys[new], lacks[new]
        starts = np.flatnonzero(np.append(True, codes[1:] != codes[:-1]))
        sizes = np.diff(np.append(starts, len(codes)))
        # A group is named by its members, so that the many entries shared by the same sets make one group.
        names = mix(np.add.reduceat(mix(keys.view(np.uint64)), starts)).view(np.int64)
        keep = np.repeat(sizes > 1, sizes)
        return pa.table({"bucket": np.repeat(names, sizes)[keep], "member": keys[keep], "lacks": lacks[keep].astype(np.int32)}).group_by(
            ["bucket", "member"]).aggregate([("lacks", "min")]).rename_columns(["bucket", "member", "lacks"])

    return entries.groupBy("shard").applyInArrow(meet, "bucket long, member long, lacks int").groupBy("bucket", "member").agg(
        F.min("lacks").alias("lacks"))


def texts_of(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """One text for each wanted set, with the size and the sketch of the set: ``(set_key, text, n, sketch)``."""

    def keyed(batches):
        for batch in batches:
            found = {}
            for row, shingles in enumerate(shingle_sets(texts_in(batch))):
                key = set_key(shingles)
                if key is not None:
                    found.setdefault(key, row)
            rows = pa.array(list(found.values()), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.int64()), batch.column("text").take(rows)], ["set_key", "text"])

    every = docs.select("text").mapInArrow(keyed, "set_key long, text string")
    wanted = every.join(keys, "set_key", "left_semi").groupBy("set_key").agg(F.first("text").alias("text"))
    return with_sketches(wanted)


def with_sketches(texts: DataFrame, bits: int = SKETCH_BITS) -> DataFrame:
    """``texts (set_key, text)`` with the size ``n`` and the ``sketch`` of each set.

    The sketch counts, modulo 2, the shingles that fall on each of its ``bits``, a multiple of 64.
    """

    def sketched(batches):
        for batch in batches:
            sizes, sketches = [], []
            for shingles in shingle_sets(texts_in(batch)):
                odd = np.bincount((shingles % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
                sizes.append(len(shingles))
                sketches.append(np.packbits(odd.astype(bool)).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(sizes, pa.int64()), pa.array(sketches, pa.list_(pa.int64()))], ["set_key", "text", "n", "sketch"])

    return texts.mapInArrow(sketched, "set_key long, text string, n long, sketch array<long>")


def may_be_similar(percent: int) -> Column:
    """Whether the sets of a pair may be similar, by their sizes ``n_a``, ``n_b`` and sketches ``sketch_a``, ``sketch_b``.

    Each bit that differs between two sketches stands for at least one shingle
    that only one of the sets has.  So this never rules out a similar pair.
    """
    apart = F.aggregate(F.zip_with("sketch_a", "sketch_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, n: total + n)
    return apart * (100 + percent) <= (F.col("n_a") + F.col("n_b")) * (100 - percent)


def similar(texts: DataFrame, percent: int) -> Callable[[DataFrame], DataFrame]:
    """A function that keeps the pairs ``(a, b)`` of set keys whose sets are similar."""

    def compare(batches):
        for batch in batches:
            first, second = (shingle_sets(texts_in(batch, x)) for x in ("text_a", "text_b"))
            yield batch.select(["a", "b"]).filter(
                pa.array([jaccard_at_least(x, y, percent) for x, y in zip(first, second, strict=True)], pa.bool_()))

    def verify(pairs: DataFrame) -> DataFrame:
        for side in "ab":
            pairs = pairs.join(texts.select(F.col("set_key").alias(side), F.col("text").alias(f"text_{side}")), side)
        return pairs.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")

    return verify
