"""The trie of conversation prefixes: who shares which opening turns, and what sharing them saves.

Distinct conversations are sorted by their turns and cut into shards.  Each shard writes its trie as balanced
parentheses, an opening one per node in depth-first order.  The matching closing parenthesis delimits a node's
subtree, so members, leaves and savings are differences of running sums.  Only the first and the last path of a
shard, its spines, can continue in another shard; these few nodes are merged in one trie of their own.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffline.llm.common import broadcast_if_small, partitions, read_table, stored

# Hexadecimal digits that stand for one turn in a path.
_WIDTH = 32
_NO_IDS = hashlib.sha256().hexdigest()

# Conversation ids that differ only in this many low bits are listed together before a path's list is hashed.
_LIST_BITS = 12


class Parentheses:
    """A tree as balanced parentheses, from its nodes' depths in depth-first order."""

    def __init__(self, depths: np.ndarray):
        n = len(depths)
        self.opens = 2 * np.arange(n) - depths
        steps = np.full(2 * n, -1)
        steps[self.opens] = 1
        # Per block of 1, 2, 4, ... positions, the lowest excess of opening over closing parentheses in it.
        self.lowest = [np.cumsum(steps)]
        while len(self.lowest[-1]) > 1:
            level = self.lowest[-1]
            if len(level) % 2:
                level = self.lowest[-1] = np.append(level, np.iinfo(np.int64).max)
            self.lowest.append(np.minimum(level[::2], level[1::2]))
        self.closes = self._find_closes()
        leaf = np.zeros(2 * n, np.int64)
        leaf[self.opens] = steps[self.opens + 1] < 0
        self.is_leaf = leaf[self.opens] > 0
        self._leaves = np.append(0, np.cumsum(leaf))
        self.ends = np.arange(n) + (self.closes - self.opens + 1) // 2

    def _find_closes(self) -> np.ndarray:
        """For all opening parentheses at once: the next position whose excess is lower."""
        wanted, at, out = self.lowest[0][self.opens] - 1, self.opens.copy(), np.zeros(len(self.opens), np.int64)
        who, found = np.arange(len(at)), []
        for level, lows in enumerate(self.lowest[:-1]):
            # The right neighbour of a left block is searched if its lowest excess is low enough.
            here = (at % 2 == 0) & (lows[at | 1] <= wanted[who])
            found.append((level, who[here], at[here] + 1))
            who, at = who[~here], at[~here] // 2
        for level, who, at in found:
            for below in range(level - 1, -1, -1):
                at = 2 * at
                at += self.lowest[below][at] > wanted[who]
            out[who] = at
        return out

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Per node, the sum of ``values`` over its subtree."""
        running = np.append(0, np.cumsum(values))
        return running[self.ends] - running[:-1]

    def leaves(self) -> np.ndarray:
        """Per node, the childless nodes of its subtree."""
        return self._leaves[self.closes + 1] - self._leaves[self.opens]


def _parents(depths: np.ndarray) -> np.ndarray:
    """Per node in depth-first order, its parent: the last node before it that is one level up (-1 for the root)."""
    n = len(depths)
    keys = np.sort(depths * n + np.arange(n))
    above = np.searchsorted(keys, (depths - 1) * n + np.arange(n)) - 1
    return np.where(depths > 0, keys[above] % n, -1)


def _lowest_members(depths: np.ndarray, parents: np.ndarray, members: np.ndarray) -> np.ndarray:
    """Per node, the lowest of ``members`` in its subtree."""
    lowest, order = members.copy(), np.argsort(-depths, kind="stable")
    for nodes in np.split(order, np.flatnonzero(np.diff(depths[order])) + 1)[:-1]:
        np.minimum.at(lowest, parents[nodes], lowest[nodes])
    return lowest


_NODES = ("spine string, parent_spine string, shard int, place long, depth long, chars long, conv_id long, parent_conv_id long, "
          "n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string")


def _spine_keys(path: str) -> list[str]:
    """A key for each prefix of a path, the empty one included."""
    state, keys = hashlib.sha256(), [_NO_IDS]
    for start in range(0, len(path), _WIDTH):
        state.update(path[start:start + _WIDTH].encode())
        keys.append(state.copy().hexdigest())
    return keys


def _shard_nodes(batches):
    """The nodes of one shard, whose distinct paths arrive sorted."""
    table = pa.Table.from_batches(list(batches))
    if not len(table):
        return
    paths = table.column("path").to_pylist()
    chars = [np.asarray(c, np.int64) for c in table.column("chars").to_pylist()]
    # A path adds the nodes below the last one that it shares with the path before it; the first one also adds the root.
    depths, weights, ends, before = [np.zeros(1, np.int64)], [np.zeros(1, np.int64)], [], np.zeros(0, f"S{_WIDTH}")
    total = 1
    for path, weight in zip(paths, chars, strict=True):
        turns = np.frombuffer(path.encode(), f"S{_WIDTH}")
        m = min(len(turns), len(before))
        same = turns[:m] == before[:m]
        shared = m if same.all() else int(same.argmin())
        depths.append(np.arange(shared + 1, len(turns) + 1))
        weights.append(weight[shared:])
        total += len(turns) - shared
        ends.append(total - 1)
        before = turns
    depths, weights, ends = np.concatenate(depths), np.concatenate(weights), np.array(ends)
    tree, parents, n = Parentheses(depths), _parents(depths), len(depths)
    counts, ids = np.zeros(n, np.int64), np.full(n, np.iinfo(np.int64).max)
    counts[ends], ids[ends] = table.column("n_convs").to_numpy(), table.column("conv_id").to_numpy()
    lists = np.full(n, _NO_IDS, object)
    lists[ends] = table.column("ends_sha256").to_pylist()
    members, lowest = tree.sums(counts), _lowest_members(depths, parents, ids)
    # The nodes of the first and of the last path may go on in a neighbouring shard.
    spine = np.full(n, None, object)
    spine[:len(chars[0]) + 1] = _spine_keys(paths[0])
    node = ends[-1]
    for key in reversed(_spine_keys(paths[-1])):
        spine[node] = key
        node = parents[node]
    inner = np.equal(spine, None).astype(bool)
    yield from _node_table(
        spine, np.where(parents >= 0, spine[parents], None), np.full(n, TaskContext.get().partitionId()), np.arange(n), depths, weights,
        lowest, lowest[parents], members, np.bincount(parents[1:][inner[1:]], minlength=n), tree.sums(tree.is_leaf & inner),
        tree.sums(np.where(inner, (members - 1) * weights, 0)), lists).to_batches()


def _node_table(*columns) -> pa.Table:
    fields = [f.split() for f in _NODES.split(", ")]
    kinds = {"string": pa.string(), "long": pa.int64(), "int": pa.int32()}
    return pa.table([pa.array(c, kinds[kind]) for c, (_, kind) in zip(columns, fields, strict=True)], names=[name for name, _ in fields])


def _merged_spines(table: pa.Table) -> pa.Table:
    """The spine nodes of all shards, with what lies below them in any shard."""
    table = table.sort_by([("shard", "ascending"), ("place", "ascending")])
    col = {name: table.column(name).to_numpy() for name in table.column_names if name not in ("spine", "parent_spine", "ends_sha256")}
    tree, parents, n = Parentheses(col["depth"]), _parents(col["depth"]), len(table)
    children = col["n_children"] + np.bincount(parents[1:], minlength=n)
    # The sums of the shards leave out spine nodes, which are counted here, once each.
    leaves = col["n_leaves"] + tree.sums(children == 0)
    saved = col["saved_tokens"] + tree.sums((col["n_convs"] - 1) * col["chars"])
    above = pa.array(np.where(parents >= 0, col["conv_id"][parents], 0), pa.int64(), mask=parents < 0)
    return _node_table(table.column("spine").to_pylist(), [None] * n, col["shard"], col["place"], col["depth"], col["chars"], col["conv_id"],
                       above, col["n_convs"], children, leaves, saved, table.column("ends_sha256").to_pylist())


def _listed(batches):
    """One row per path, from its sorted lists of conversation ids: their number, the first, and the digest of all."""
    open_, out = None, []
    for batch in batches:
        for row in batch.to_pylist():
            if open_ is None or row["path"] != open_["path"]:
                if open_ is not None:
                    out.append(open_ | {"ends_sha256": state.hexdigest()})
                open_ = {k: row[k] for k in ("path", "chars", "conv_id", "n_convs")}
                state = hashlib.sha256(row["ids"].encode())
            else:
                open_["n_convs"] += row["n_convs"]
                state.update(b"," + row["ids"].encode())
        if out:
            yield from _paths_table(out).to_batches()
            out = []
    if open_ is not None:
        yield from _paths_table([open_ | {"ends_sha256": state.hexdigest()}]).to_batches()


def _paths_table(rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, pa.schema([("path", pa.string()), ("chars", pa.list_(pa.int64())), ("conv_id", pa.int64()),
                                                 ("n_convs", pa.int64()), ("ends_sha256", pa.string())]))


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """``(conv_id, turns)``: per conversation, its turns in order as ``(place, digest, chars)``.

    Turns come in the order of ``turn``, those without a number first; role, then text decide ties.  A missing role
    or text counts as empty.  Rows without a ``conv_id`` belong to no conversation and are left out.
    """
    rows = conversations.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    turn = F.struct(F.row_number().over(order).alias("place"),
                    F.md5(F.concat(F.octet_length("role").cast("string"), F.lit(":"), "role", "text").cast("binary")).alias("digest"),
                    F.length("text").cast("long").alias("chars"))
    return rows.select("conv_id", turn.alias("turn")).groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))


def prefix_nodes(conversations: DataFrame) -> DataFrame:
    """One row per distinct sequence of opening turns of ``conversations``, given as :func:`numbered_turns` returns them.

    ``conv_id`` is the smallest conversation that starts with the sequence, ``n_convs`` their number and ``depth``
    the number of turns; the row of depth 0 stands for all conversations.  ``n_leaves`` counts the sequences below (or
    the row itself) that nothing continues.  ``saved_tokens`` is the text, in characters, that is stored once
    instead of once per conversation, over the whole subtree.  ``ends_sha256`` identifies the conversations that end
    exactly here.  Without conversations there are no rows.  Each conversation's digests must fit into a task.
    """
    spark = conversations.sparkSession
    shards = partitions(spark)
    paths = conversations.select("conv_id", F.array_join("turns.digest", "").alias("path"), F.col("turns.chars").alias("chars"))
    # Many conversations can be the same: their ids are listed in pieces, and the pieces hashed one after the other.
    lists = paths.groupBy("path", F.shiftright("conv_id", _LIST_BITS).alias("piece")).agg(
        F.first("chars").alias("chars"), F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    distinct = lists.repartition(shards, "path").sortWithinPartitions("path", "piece").mapInArrow(
        _listed, "path string, chars array<long>, conv_id long, n_convs long, ends_sha256 string")
    nodes = stored(distinct.repartitionByRange(shards, "path").sortWithinPartitions("path").mapInArrow(_shard_nodes, _NODES))
    first = F.min(F.struct("shard", "place"))
    spines = nodes.where("spine IS NOT NULL").groupBy("spine").agg(
        first.alias("first"), F.max("depth").alias("depth"), F.max("chars").alias("chars"), F.min("conv_id").alias("conv_id"),
        *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")),
        F.coalesce(F.max(F.when(F.col("ends_sha256") != _NO_IDS, F.col("ends_sha256"))), F.lit(_NO_IDS)).alias("ends_sha256"))
    # Two paths per shard: few enough for one task.
    spines = stored(spines.select("*", "first.*").drop("first").groupBy().applyInArrow(_merged_spines, _NODES))
    out = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
    inner = nodes.where("spine IS NULL").withColumnRenamed("parent_conv_id", "own_parent").join(
        broadcast_if_small(spines.select(F.col("spine").alias("parent_spine"), F.col("conv_id").alias("spine_conv"))), "parent_spine", "left")
    return inner.withColumn("parent_conv_id", F.coalesce("spine_conv", "own_parent")).select(*out).union(spines.select(*out))


def shared_openings(conversations: DataFrame, family: int = 100, most: int = 6) -> DataFrame:
    """:func:`numbered_turns`, where each conversation opens with turns of the first one of its ``family`` of ids.

    Their number, below ``most``, follows from the id; they replace as many of the conversation's own turns.
    """
    turns = stored(numbered_turns(conversations))
    heads = turns.where(F.col("conv_id") % family == 0).select(F.col("conv_id").alias("head"), F.slice("turns", 1, most).alias("opening"))
    taken = (F.crc32(F.col("conv_id").cast("string").cast("binary")) % most).cast("int")
    rows = turns.withColumn("head", F.col("conv_id") - F.col("conv_id") % family).join(heads, "head", "left")
    own = F.slice("turns", taken + 1, F.size("turns"))
    opening = F.slice(F.coalesce("opening", F.slice("turns", 1, 0)), F.lit(1), taken)
    return rows.select("conv_id", F.concat(opening, own).alias("turns"))


def conversation_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """The prefix trie of all conversations, which open with turns of the first one of their hundred."""
    return prefix_nodes(shared_openings(read_table(spark, folder, "conversations")))
