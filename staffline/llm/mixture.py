"""A training mix that takes each source's share of words exactly and spreads it over shards.

The documents of a source, in random order, form a stream of words, which is
read up to three times over until the source's target is met.  The stream is cut
into blocks.  A tree then deals the blocks to shards: each node splits its
blocks of every source between its two halves by a multivariate hypergeometric
draw, as if all blocks had been shuffled together.  Every node seeds its own
draw, so tasks can walk to their shards independently and agree.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffline.llm.common import WORD, partitions, read_table

MAX_PASSES = 3
BLOCK_WORDS = 16_384
SHARD_BLOCKS = 64

# The draws are exact up to a billion blocks; larger corpora get larger blocks.
MAX_BLOCKS = 500_000_000

# A mix has a weight for each source, so a list of sources is short.
MAX_SOURCES = 100_000


def word_targets(sizes: list[int], weights: list[float], max_passes: int = MAX_PASSES) -> list[float]:
    """Split the sum of ``sizes`` by weight; what a source can't fill goes to the others by weight."""
    targets, open_, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while open_:
        total = sum(weights[i] for i in open_)
        full = {i for i in open_ if left * weights[i] / total > max_passes * sizes[i]}
        for i in full or open_:
            targets[i] = float(max_passes * sizes[i]) if full else left * weights[i] / total
        left -= sum(targets[i] for i in full)
        open_ = open_ - full if full else set()
    return targets


def shard_quotas(blocks: list[int], shards: int, seed: int, first: int, last: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For shards ``first`` to ``last - 1``: the shard, and per source its first block and number of blocks."""
    total = sum(blocks)
    bound = [total * i // shards for i in range(shards + 1)] if shards < 1000 else None
    before = lambda i: bound[i] if bound else total * i // shards
    nodes = [(0, shards, np.array(blocks, np.int64), np.zeros(len(blocks), np.int64))]
    while nodes:
        low, high, own, start = nodes.pop()
        if high <= first or low >= last:
            continue
        if high - low == 1:
            yield low, start, own
            continue
        middle = (low + high) // 2
        draw = np.random.default_rng([seed, low, high])
        left = draw.multivariate_hypergeometric(own, before(middle) - before(low), method="marginals")
        nodes += [(middle, high, own - left, start + left), (low, middle, left, start)]


def _step(n: int) -> int:
    """A stride that visits all of 0..n-1 far from neighbour to neighbour."""
    stride = max(1, int(n * 0.618))
    while math.gcd(stride, n) != 1:
        stride += 1
    return stride


def plan_sources(sized: DataFrame, weights: dict | None = None) -> list[dict]:
    """Size, target and blocks of each source of ``sized (source, size)``, by name, null last.

    Sources without an entry in ``weights`` weigh 1, 2, 3, 1, 2, 3 and so on in that order.
    """
    rows = sized.groupBy("source").agg(F.sum("size").alias("size")).limit(MAX_SOURCES + 1).collect()
    if len(rows) > MAX_SOURCES:
        raise ValueError(f"A mix takes at most {MAX_SOURCES} sources; group the sources first.")
    rows.sort(key=lambda row: (row["source"] is None, row["source"] or ""))
    sizes = [row["size"] for row in rows]
    targets = word_targets(sizes, [(weights or {}).get(row["source"], i % 3 + 1) for i, row in enumerate(rows)])
    length = max(BLOCK_WORDS, -(-sum(sizes) // MAX_BLOCKS))
    plans = []
    for number, (row, size, target) in enumerate(zip(rows, sizes, targets, strict=True)):
        blocks = -(-round(target) // length)
        plans.append({"source": row["source"], "source_no": number, "source_size": size, "target": target, "quota": round(target),
                      "block_words": length, "blocks": blocks, "stride": _step(blocks) if blocks else 1})
    return plans


_PLAN = "source string, source_no int, source_size long, target double, quota long, block_words long, blocks long, stride long"


def _in_streams(docs: DataFrame, plans: list[dict], seed: int) -> DataFrame:
    """``docs`` with their source's plan, a name for the row and the place of its first word in the source's stream.

    Places come from two sums, over the buckets of a source and within a bucket,
    so that a large source is spread over many tasks.
    """
    spark = docs.sparkSession
    sources = spark.createDataFrame(plans, _PLAN).withColumnRenamed("source", "plan_source")
    buckets = 16 * partitions(spark)
    placed = docs.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("plan_source"))).drop("plan_source")
    placed = placed.withColumn("bucket", F.pmod(F.xxhash64(F.lit(seed), "doc_id", "size", "mark"), F.lit(buckets)))
    sums = placed.groupBy("source_no", "bucket").agg(F.sum("size").alias("words"))
    along = Window.partitionBy("source_no").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("source_no", "bucket", F.coalesce(F.sum("words").over(along), F.lit(0)).alias("before"))
    inside = Window.partitionBy("source_no", "bucket").orderBy(F.xxhash64("doc_id", "mark"), "doc_id", "mark", "size")
    placed = placed.withColumns({
        "row_no": F.row_number().over(inside),
        "start": F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")})
    return placed.join(sums, ["source_no", "bucket"]).withColumn("start", F.col("start") + F.col("before")).drop("before")


def draw_pieces(docs: DataFrame, weights: dict | None = None, seed: int = 0) -> DataFrame:
    """The pieces of ``docs`` that the mix takes, with their shard; rows that it leaves out have a null shard.

    Needs ``doc_id``, ``source``, ``size`` (words) and ``mark`` (any hash that
    tells texts apart).  A piece is ``n_words`` words from ``first_word`` on, in
    pass ``round`` over the source; documents are cut only where a block ends.
    """
    spark = docs.sparkSession
    plans = plan_sources(docs, weights)
    blocks = [plan["blocks"] for plan in plans]
    shards = -(-sum(blocks) // SHARD_BLOCKS)

    def deal(frames):
        for frame in frames:
            if len(frame):
                for shard, start, count in shard_quotas(blocks, shards, seed, int(frame["id"].min()), int(frame["id"].max()) + 1):
                    yield pd.DataFrame({"source_no": np.arange(len(start), dtype=np.int32), "shard": shard, "from": start, "n": count})[count > 0]

    dealt = spark.range(0, shards, 1, min(max(1, shards), partitions(spark))).mapInPandas(deal, "source_no int, shard long, from long, n long")
    dealt = dealt.select("source_no", "shard", F.explode(F.expr("sequence(`from`, `from` + n - 1)")).alias("place"))
    rounds = _in_streams(docs, plans, seed).withColumn(
        "round", F.explode_outer(F.expr("if(size > 0 AND start < quota, sequence(0L, (quota - start - 1) div source_size), NULL)")))
    rounds = rounds.withColumns({"low": F.expr("round * source_size + start"), "high": F.expr("least(round * source_size + start + size, quota)")})
    cut = rounds.withColumn("block", F.explode_outer(F.expr("sequence(low div block_words, (high - 1) div block_words)")))
    pieces = cut.withColumns({
        "place": F.expr("block * stride % blocks"),
        "first_word": F.expr("greatest(low, block * block_words) - low"),
        "n_words": F.expr("least(high, (block + 1) * block_words) - greatest(low, block * block_words)")})
    return pieces.join(dealt, ["source_no", "place"], "left").drop("low", "high", "block", "place")


def _sized(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "source", "text", F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long").alias("size"),
                       F.xxhash64("text").alias("mark"))


def mix_sources(docs: DataFrame, weights: dict | None = None, seed: int = 0) -> DataFrame:
    """The mixed corpus: ``(shard, place, doc_id, source, round, first_word, n_words, text)``.

    ``place`` is a row's position in its shard after a local shuffle.  Each
    source gives its target of words to the word; the same input gives the same
    mix.  Documents without words give nothing.  Repeated rows are documents of
    their own.  A missing source is a source.
    """
    pieces = draw_pieces(_sized(docs), weights, seed).where("shard IS NOT NULL")
    words = F.regexp_extract_all("text", F.lit(WORD + r"[\x20\x09-\x0D]*"), F.lit(0))
    part = F.array_join(F.slice(words, F.col("first_word").cast("int") + 1, F.col("n_words").cast("int")), "")
    text = F.when(F.col("n_words") == F.col("size"), F.col("text")).otherwise(part)
    inside = Window.partitionBy("shard").orderBy(F.xxhash64(F.lit(seed), "mark", "doc_id", "round", "first_word"), "doc_id", "row_no", "bucket")
    return pieces.select("shard", F.row_number().over(inside).alias("place"), "doc_id", "source", "round", "first_word", "n_words", text.alias("text"))


def document_shares(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the default mix takes from each document, beside its source's size and target."""
    pieces = draw_pieces(_sized(read_table(spark, folder, "documents")).drop("text"))
    keys = ["doc_id", "size", "source_size", "target"]
    taken = F.coalesce(F.sum(F.when(F.col("shard").isNotNull(), F.col("n_words"))), F.lit(0))
    return pieces.groupBy(*keys, "source_no", "bucket", "row_no").agg(taken.alias("taken")).select(*keys, "taken")
