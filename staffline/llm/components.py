"""Connected components of a link table, and of groups whose members still need comparing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffline.llm.common import stored
from staffline.llm.shingle_sets import LACK_SCALE, may_be_similar, similar


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links (a, b)``: the smallest node it can reach.

    Each round takes the smallest root among a node's neighbours and then that
    root's own root, so long chains shorten by half.  State stays in the shared
    checkpoint folder; nothing is collected.
    """
    both = links.select("a", "b").union(links.select(F.col("b"), F.col("a")))
    ends = stored(both.union(both.select("a", F.col("a"))).toDF("a", "b").distinct())
    roots = stored(ends.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root")))
    while True:
        seen = ends.join(roots, F.col("b") == F.col("node")).groupBy("a").agg(
            F.min("root").alias("least"), F.max("root").alias("most"))
        seen = stored(seen)
        if seen.where("least < most").isEmpty():
            return roots
        jump = roots.select(F.col("node").alias("via"), F.col("root").alias("further"))
        roots = stored(seen.join(jump, F.col("least") == F.col("via")).select(
            F.col("a").alias("node"), F.least("least", "further").alias("root")))


def connect_groups(members: DataFrame, copies: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """``(node, root)`` of the components that similar sets within groups form.

    ``members (bucket, member, lacks)`` lists groups that hold every pair worth
    comparing, ``copies (member, copies)`` says how often each set occurs, and
    ``texts (set_key, text, n, sketch)`` describes the sets.

    At the first entry that two similar sets share, neither can have spent more
    shingles than it may lack.  Other pairs are passed over there, and so are
    those that differ too much by their sketches.

    Comparing all pairs of a large group is wasteful, because one link is enough
    to join two components.  So each group is first compared with its most typical
    member, which has the fewest shingles of its own.  Then only pairs that still
    lie in different components are compared, all of them, which makes the
    components the same as those of a full comparison.
    """
    verify = similar(texts, percent)
    sets = texts.select(F.col("set_key").alias("member"), "n", "sketch").join(copies, "member")
    members = stored(members.join(sets, "member").withColumn("left", F.expr(f"n * ({LACK_SCALE} - lacks) / {LACK_SCALE}")))
    side = lambda df, x, *more: df.select("bucket", *(F.col(c).alias(f"{c}_{x}") for c in ("member", "n", "left", "sketch", *more)))
    possible = (F.least("left_a", "left_b") * (100 + percent) >= (F.col("n_a") + F.col("n_b")) * percent) & may_be_similar(percent)

    typical = F.max_by(F.struct("member", "n", "left", "sketch"), F.struct(-F.col("lacks"), "copies", "member"))
    leaders = members.groupBy("bucket").agg(typical.alias("lead")).select("bucket", "lead.*")
    stars = side(members, "a").join(side(leaders, "b"), "bucket").where((F.col("member_a") != F.col("member_b")) & possible)
    stars = stored(stars.select(F.least("member_a", "member_b").alias("a"), F.greatest("member_a", "member_b").alias("b")).distinct())
    links = stored(verify(stars))
    roots = components(links)

    placed = members.join(roots, F.col("member") == F.col("node"), "left").withColumn("root", F.coalesce("root", "member"))
    apart = placed.groupBy("bucket").agg(F.min("root").alias("least"), F.max("root").alias("most")).where("least < most")
    rest = stored(placed.join(apart.select("bucket"), "bucket"))
    left, right = side(rest, "a", "root"), side(rest, "b", "root")
    pairs = left.join(right, (left["bucket"] == right["bucket"]) & (F.col("member_a") < F.col("member_b")) & (F.col("root_a") != F.col("root_b")) & possible)
    pairs = pairs.select(F.col("member_a").alias("a"), F.col("member_b").alias("b")).distinct()
    more = stored(verify(pairs.join(stars, ["a", "b"], "left_anti")))
    return roots if more.isEmpty() else components(links.union(more))
