"""Removal of lines that repeat across documents.

Every line that several documents hold goes into a sharded index: a minimal
perfect hash gives each line a slot in small arrays with its hashes, the
document that may keep it and the number of documents that hold it.  Documents
send the hashes of their lines, never the lines, to the shards and learn which
to drop.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staffline.llm.common import SPACES, ascii_lower, partitions, read_table, stored
from staffline.llm.shingles import mix

MIN_CHARS = 10

# Stands for a missing doc_id, so that such rows keep a line only if no other document has it.
_NO_ID = (1 << 63) - 1


class PerfectHash:
    """Slots 0..n-1 for n distinct 64-bit keys, in about three bits a key.

    Each level is a bit array; a key that is alone at its place there sets the
    bit, the others go on to the next level.  A key's slot is the number of bits
    set before its own.  Keys that were not built in get -1 or any slot, so a
    slot's fingerprint must be compared.
    """

    def __init__(self, sizes: np.ndarray, bits: np.ndarray):
        self.sizes, self.bits = sizes, bits

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        sizes, bits = [], []
        while len(keys):
            size = max(64, len(keys) * 3 // 2)
            at = cls._places(keys, len(sizes), size)
            counts = np.bincount(at, minlength=size)
            bits.append(counts == 1)
            sizes.append(size)
            keys = keys[counts[at] != 1]
        return cls(np.array(sizes, np.int64), np.concatenate(bits) if bits else np.zeros(0, bool))

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys + np.uint64(level + 1)) % np.uint64(size)).astype(np.int64)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        out, open_, start = np.full(len(keys), -1), np.arange(len(keys)), 0
        ranks = np.cumsum(self.bits) - 1
        for level, size in enumerate(self.sizes):
            at = start + self._places(keys[open_], level, int(size))
            hit = self.bits[at]
            out[open_[hit]] = ranks[at[hit]]
            open_, start = open_[~hit], start + int(size)
        return out

    def to_bytes(self) -> tuple[bytes, bytes]:
        return self.sizes.tobytes(), np.packbits(self.bits).tobytes()

    @classmethod
    def from_bytes(cls, sizes: bytes, bits: bytes) -> PerfectHash:
        lengths = np.frombuffer(sizes, np.int64)
        return cls(lengths, np.unpackbits(np.frombuffer(bits, np.uint8), count=int(lengths.sum())).astype(bool))


def _line_keys(text):
    """``(line, print)`` per line of a text: two hashes of the line's key, NULL for short keys."""
    # Two steps, or each line would be stripped once per use of its key.
    stripped = F.transform(F.split(ascii_lower(F.coalesce(text, F.lit(""))), "\n"), lambda line: F.btrim(line, F.lit(SPACES)))
    return F.transform(stripped, lambda key: F.when(
        F.length(key) >= MIN_CHARS, F.struct(F.xxhash64(key).alias("line"), F.hash(key).alias("print"))))


_INDEX = "shard long, sizes binary, bits binary, lines binary, prints binary, owners binary, counts binary"


def _build_shard(table: pa.Table) -> pa.Table:
    keys = table.column("line").to_numpy().view(np.uint64)
    # Two lines with one 64-bit hash can't both have a slot; the fingerprint of the first decides.
    keys, first = np.unique(keys, return_index=True)
    table, index = table.take(first), PerfectHash.build(keys)
    order = np.argsort(index.slots(keys))
    arrays = [table.column(c).to_numpy()[order].astype(t).tobytes() 
              for c, t in (("line", np.int64), ("print", np.int32), ("owner", np.int64), ("docs", np.int64))]
    return pa.table([table.column("shard")[:1], *(pa.array([x], pa.binary()) for x in (*index.to_bytes(), *arrays))],
                    names=["shard", "sizes", "bits", "lines", "prints", "owners", "counts"])


def _probe_shard(probes: pa.Table, index: pa.Table) -> pa.Table:
    if not len(index) or not len(probes):
        return probes.select(["doc", "line"])[:0]
    row = index.to_pylist()[0]
    keys = probes.column("line").to_numpy()
    slots = PerfectHash.from_bytes(row["sizes"], row["bits"]).slots(keys.view(np.uint64))
    lines, prints, owners, counts = (np.frombuffer(row[k], t) for k, t in (
        ("lines", np.int64), ("prints", np.int32), ("owners", np.int64), ("counts", np.int64)))
    repeated = (slots >= 0) & (lines[slots] == keys) & (prints[slots] == probes.column("print").to_numpy()) & (counts[slots] > 1)
    return probes.select(["doc", "line"]).filter(pa.array(repeated & (owners[slots] != probes.column("doc").to_numpy())))


def lines_to_drop(docs: DataFrame) -> DataFrame:
    """``(doc, drops)``: per document, the hashes of its lines that another document keeps."""
    shards = 4 * partitions(docs.sparkSession)
    held = docs.select(F.coalesce("doc_id", F.lit(_NO_ID)).alias("doc"), F.explode(F.array_distinct(_line_keys(F.col("text")))).alias("key"))
    held = held.where("key IS NOT NULL").select("doc", "key.line", "key.print", F.pmod("key.line", F.lit(shards)).alias("shard"))
    repeated = stored(held.groupBy("shard", "line", "print").agg(
        F.min("doc").alias("owner"), F.max("doc").alias("last"), F.count("*").alias("docs")).where("owner < last").drop("last"))
    # A line that many documents hold would send them all to one task.  Such a
    # shard is copied, in proportion to its load; there are few, since the loads
    # add up to the whole.
    loads = repeated.groupBy("shard").agg(F.sum("docs").alias("load"))
    share = (loads.agg(F.sum("load")).first()[0] or 0) * 2 // shards + 1
    copies = loads.select("shard", F.expr(f"load div {share} + 1").alias("copies"))
    index = repeated.groupBy("shard").applyInArrow(_build_shard, _INDEX).join(copies, "shard")
    index = index.withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1))).drop("copies")
    probes = held.join(F.broadcast(copies.where("copies > 1")), "shard", "left").withColumn(
        "copy", F.pmod(F.xxhash64("doc"), F.coalesce("copies", F.lit(1)))).drop("copies")
    dropped = probes.groupBy("shard", "copy").cogroup(index.groupBy("shard", "copy")).applyInArrow(_probe_shard, "doc long, line long")
    return dropped.groupBy("doc").agg(F.collect_list("line").alias("drops"))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with each repeated line only in the document with the smallest ``doc_id`` that holds it.

    Lines are compared without the space around them and with A-Z in lower case;
    keys of fewer than 10 characters always stay.  Adds ``n_lines`` (before
    dropping) and ``n_dropped``, in place of columns of those names.  A missing
    or empty text is one empty line and comes back as an empty text.  Rows that
    share a ``doc_id`` count as one document, and so do rows without one, which
    come last.  No row is lost.
    """
    rows = docs.select(
        F.struct(*docs.columns).alias("row"), F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce("doc_id", F.lit(_NO_ID)).alias("doc"))
    rows = rows.join(lines_to_drop(docs), "doc", "left").select(
        "row", "text", "drops", F.when(F.col("drops").isNotNull(), F.transform(_line_keys(F.col("text")), lambda k: k["line"])).alias("lines"))

    def clean(batches):
        for batch in batches:
            texts, totals, gone = [], [], []
            for text, drops, lines in zip(*(batch.column(c).to_pylist() for c in ("text", "drops", "lines")), strict=True):
                parts = text.split("\n")
                drops = set(drops or ())
                kept = [p for p, line in zip(parts, lines, strict=True) if line not in drops] if drops else parts
                texts.append("\n".join(kept))
                totals.append(len(parts))
                gone.append(len(parts) - len(kept))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(texts, pa.string()), pa.array(totals, pa.int64()), pa.array(gone, pa.int64())],
                ["row", "clean", "n_lines", "n_dropped"])

    schema = T.StructType([rows.schema["row"]]).add("clean", "string").add("n_lines", "long").add("n_dropped", "long")
    done = rows.mapInArrow(clean, schema)
    kept = [F.col("clean").alias("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return done.select(*kept, "n_lines", "n_dropped")


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document has and loses, and a digest of what is left."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
