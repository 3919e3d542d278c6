"""Shared beginnings of conversations: a trie of their turns, with totals over every subtree.

A node is known by the smallest conversation that runs through it and its depth, so the nodes of one smallest
conversation form a chain. Totals come from centroid decomposition, which needs few rounds however deep the trie is.
Where the trie is too large for one task it is cut first: whole subtrees of bounded weight, then stretches of chains.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from devicelens.llm.arrays import whole_groups
from devicelens.sources.workspace import ship_package, work_table

#: Turn numbers of one conversation that a task orders at once.
TURNS_AT_ONCE = 4096
#: Turns at and below a node, from which on its subtree is no longer totalled in one piece; larger pieces each level up.
PIECE_TURNS = 50_000
PIECE_GROWTH = 16
#: Nodes that one task takes at most where the trie is not cut further.
PIECE_NODES = 100_000
#: Nodes that hold more than one in this many of all turns are looked up in every task; there are fewer of them than that.
FREQUENT_ONE_IN = 1000


def _running(rows: DataFrame, values: dict[str, Column], order: list[Column]) -> DataFrame:
    """``rows`` with running sums of ``values`` along each conversation, and with totals named ``all <name>``.

    Stretches of a conversation are summed apart and then moved by what stands before them.
    """
    part = Window.partitionBy("conv", "stretch")
    sums = [F.sum(value).over(part.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)).alias(name) for name, value in values.items()]
    totals = [F.sum(value).over(part).alias(f"all {name}") for name, value in values.items()]
    stretches = rows.groupBy("conv", "stretch").agg(*[F.sum(value).alias(name) for name, value in values.items()])
    before, whole = Window.partitionBy("conv").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy("conv")
    moved = [F.coalesce(F.sum(name).over(before), F.lit(0)).alias(f"before {name}") for name in values]
    stretches = stretches.select("conv", "stretch", F.count("*").over(whole).alias("stretches"), *moved, *[F.sum(name).over(whole).alias(f"whole {name}") for name in values])
    joined = rows.select("*", *sums, *totals).join(stretches.where("stretches > 1").drop("stretches"), ["conv", "stretch"], "left")
    out = [(F.col(name) + F.coalesce(f"before {name}", F.lit(0))).alias(name) for name in values]
    return joined.select(*rows.columns, *out, *[F.coalesce(f"whole {name}", f"all {name}").alias(f"all {name}") for name in values])


def number_turns(turns: DataFrame, key: str = "conv_id", turn: str = "turn", ties: tuple[str, ...] = ("role", "text")) -> DataFrame:
    """``turns`` with each one's ``place`` in its conversation, from 1, by ``turn`` (null first), then by ``ties``."""
    stretch = F.coalesce(F.floor(F.col(turn) / TURNS_AT_ONCE).cast("long"), F.lit(-(1 << 62)))
    rows = turns.select("*", F.col(key).alias("conv"), stretch.alias("stretch"))
    return _running(rows, {"place": F.lit(1)}, [F.asc_nulls_first(c) for c in (turn, *ties)]).select(*turns.columns, "place")


def _tops(above: np.ndarray) -> np.ndarray:
    """The upper end of every node's component; a top stands above itself."""
    while not np.array_equal(further := above[above], above):
        above = further
    return further


def subtree_totals(parent: np.ndarray, weight: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sums of ``values`` (rows x columns) over the subtree of every node of a forest, by centroid decomposition.

    ``parent`` is a row or -1; ``weight`` falls from each node to its child, and the children's add up to less than their
    parent's. In every round each component is split at its centroid, the lowest node with more than half of the weight.
    The totals of the components below are added along the path from the centroid to the top.
    """
    n = len(parent)
    nodes = np.arange(n)
    above, weight = np.where(parent < 0, nodes, parent), weight.copy()
    out, alive = np.zeros_like(values), np.ones(n, bool)
    while alive.any():
        top = _tops(above)
        path = alive & (2 * weight > weight[top])
        last = path.copy()
        last[above[path & (above != nodes)]] = False
        centroid = np.full(n, -1)
        centroid[top[last]] = nodes[last]

        above[last] = nodes[last]
        lower = np.zeros_like(values)
        np.add.at(lower, _tops(above)[alive], values[alive])
        out[path] += lower[centroid[top[path]]]
        upper = path & ~last
        weight[upper] -= weight[centroid[top[upper]]]

        alive[last] = False
        loose = alive & last[above]
        above[loose] = nodes[loose]
    return out


def _rows_of(a: np.ndarray, b: np.ndarray, c: np.ndarray, d: np.ndarray) -> np.ndarray:
    """The row of (a, b) that equals each (c, d), or -1."""
    first, second = np.concatenate([a, c]), np.concatenate([b, d])
    order = np.lexsort((second, first))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(first[order]) != 0) | (np.diff(second[order]) != 0)
    code = np.empty(len(order), np.int64)
    code[order] = np.cumsum(new) - 1
    row = np.full(len(order), -1)
    row[code[: len(a)]] = np.arange(len(a))
    return row[code[len(a) :]]


def _totals_by_piece(items: DataFrame, piece: Column) -> DataFrame:
    """``a``, ``b`` and totals of all items. Those with the same ``piece`` meet in one task; parents must stand in it, if anywhere."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "piece"):
            a, b, c, d, weight, leaves, saved = (table.column(x).to_numpy() for x in ("a", "b", "parent_a", "parent_b", "weight", "leaves", "saved"))
            totals = subtree_totals(_rows_of(a, b, c, d), weight, np.stack([leaves, saved], axis=1))
            yield pa.RecordBatch.from_pydict({"a": a, "b": b, "leaves": totals[:, 0], "saved": totals[:, 1]})

    none = F.lit(-(1 << 62))
    rows = items.select(piece.alias("piece"), "a", "b", F.coalesce("parent_a", none).alias("parent_a"), F.coalesce("parent_b", none).alias("parent_b"), "weight", "leaves", "saved")
    return rows.repartition("piece").sortWithinPartitions("piece").mapInArrow(run, "a long, b long, leaves long, saved long")


def _add(items: DataFrame, hanging: DataFrame) -> DataFrame:
    """Add to the items what hangs below them (``a``, ``b``, ``leaves``, ``saved``), summed."""
    hanging = hanging.groupBy("a", "b").agg(F.sum("leaves").alias("more leaves"), F.sum("saved").alias("more saved"))
    more = [(F.col(x) + F.coalesce(f"more {x}", F.lit(0))).alias(x) for x in ("leaves", "saved")]
    return items.join(hanging, ["a", "b"], "left").select(*[c for c in items.columns if c not in ("leaves", "saved")], *more)


def _roll_up(items: DataFrame, paths: DataFrame, limit: int, below: int | None = None) -> DataFrame:
    """Totals of all items of a forest: trie nodes (``a`` conversation, ``b`` depth), or stretches of chains.

    Items have the chain and the weight of their upper end and of what stands above it. ``below`` is the limit whose
    stretches the items are.
    """

    def name(chain: str, depth: str, weight: str) -> tuple[Column, Column]:
        return F.col(chain), F.col(depth) if below is None else -1 - F.floor(F.col(weight) / below)

    heavy = F.max(F.when(F.col("weight") >= limit, F.struct("depth", "chain", "weight"))).alias("over")
    light = F.min(F.when(F.col("weight") < limit, F.struct("depth", "chain"))).alias("top")
    cuts = paths.groupBy("conv").agg(heavy, light).where("top is not null").select(F.col("conv").alias("chain"), "over", "top")
    small = work_table(items.where(F.col("weight") < limit).join(cuts, "chain"), "trie-pieces")
    over = [c.alias(x) for c, x in zip(name("over.chain", "over.depth", "over.weight"), "ab", strict=True)]
    large = work_table(_add(items.where(F.col("weight") >= limit), small.where("over is not null").select(*over, "leaves", "saved")), "trie-trunk")
    done = _totals_by_piece(small, F.xxhash64("top"))
    if large.count() <= PIECE_NODES:
        return done.unionAll(_totals_by_piece(large, F.lit(0).cast("long")))

    stretch = (-1 - F.floor(F.col("weight") / limit)).alias("stretch")
    upper = F.max(F.struct("weight", "parent_a", "parent_b", "parent_chain", "parent_weight")).alias("upper")
    stretches = work_table(large.groupBy("chain", stretch).agg(upper, F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved")), "trie-stretches")
    parent = -1 - F.floor(F.col("upper.parent_weight") / limit)
    higher = stretches.select(
        F.col("chain").alias("a"), F.col("stretch").alias("b"), F.col("upper.parent_chain").alias("parent_a"), parent.alias("parent_b"),
        "chain", "upper.weight", "upper.parent_chain", "upper.parent_weight", "leaves", "saved",
    )
    full = _roll_up(higher, paths, limit * PIECE_GROWTH, limit).withColumnsRenamed({"a": "chain", "b": "stretch"})
    hanging = stretches.drop("leaves", "saved").join(full, ["chain", "stretch"]).where("upper.parent_a is not null")
    large = _add(large, hanging.select(F.col("upper.parent_a").alias("a"), F.col("upper.parent_b").alias("b"), "leaves", "saved"))
    same = (F.col("parent_chain") == F.col("chain")) & (F.floor(F.col("parent_weight") / limit) == F.floor(F.col("weight") / limit))
    return done.unionAll(_totals_by_piece(large.withColumn("parent_a", F.when(same, F.col("parent_a"))), F.xxhash64("chain", stretch)))


def _digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined conversations that end at each node.

    Ranges of conversations are joined to text in many tasks, and the pieces of a node run through one digest in turn.
    """
    ranged = ends.repartitionByRange("chain", "depth", "conv").withColumn("range", F.spark_partition_id())
    members = F.array_join(F.transform(F.sort_array(F.collect_list("conv")), lambda c: c.cast("string")), ",")
    texts = ranged.groupBy("chain", "depth", "range").agg(members.alias("members"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for chain, depth, members in zip(*(batch.column(i).to_pylist() for i in (0, 1, 3)), strict=True):
                if (chain, depth) == node:
                    digest.update(b",")
                else:
                    if node:
                        done.append((*node, digest.hexdigest()))
                    node, digest = (chain, depth), hashlib.sha256()
                digest.update(members.encode())
            yield _rows(done)
        if node:
            yield _rows([(*node, digest.hexdigest())])

    def _rows(done: list[tuple[int, int, str]]) -> pa.RecordBatch:
        columns = list(zip(*done, strict=True)) or [(), (), ()]
        return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, (pa.int64(), pa.int64(), pa.string()), strict=True)], ["chain", "depth", "ends_sha256"])

    return texts.repartition("chain", "depth").sortWithinPartitions("chain", "depth", "range").mapInArrow(run, "chain long, depth long, ends_sha256 string")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per distinct beginning (sequence of roles and texts) of the conversations, the empty one included.

    ``conv_id`` (the smallest conversation that starts so) and ``depth`` (turns) tell nodes apart; then come the parent's
    ``parent_conv_id``, ``n_convs`` that start so, ``n_children``, ``n_leaves`` in the subtree, ``saved_tokens`` (characters
    that storing every beginning once saves in the subtree) and ``ends_sha256`` of the conversations that end there.

    Turns go by ``turn``, null first; equal numbers go by content. Null roles and texts are empty ones; repeated rows are
    turns of their own. ``conversations`` may list conversations without turns, which start and end at the empty
    beginning. Without any conversation there is no node. Keys are whole numbers; rows without one are left out.
    """
    ship_package(turns.sparkSession)
    role, text = F.coalesce(F.col(role), F.lit("")), F.coalesce(F.col(text), F.lit(""))
    content = F.unhex(F.sha2(F.concat(F.length(role), F.lit(" "), role, text), 256)).alias("content")
    rows = turns.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("conv"), F.col(turn).alias("turn"), content, F.char_length(text).cast("long").alias("chars"))
    rows = work_table(rows.withColumn("stretch", F.coalesce(F.floor(F.col("turn") / TURNS_AT_ONCE).cast("long"), F.lit(-(1 << 62)))), "turns")
    rows = _running(rows, {"depth": F.lit(1)}, [F.asc_nulls_first("turn"), F.col("content")]).withColumnRenamed("all depth", "length")

    # A beginning is told by the sum of the hashes of its turns at their places; in parts of 32 bits that can't overflow.
    rows = work_table(rows.drop("turn"), "numbered-turns")
    hashes = (F.xxhash64("depth", "content"), F.xxhash64("content", "depth"))
    parts = {f"p{i}": part for i, part in enumerate(p for h in hashes for p in (F.shiftrightunsigned(h, 32), h.bitwiseAND(0xFFFFFFFF)))}
    begun = F.unhex(F.sha2(F.concat_ws(" ", "depth", *parts), 256)).alias("begun")
    rows = _running(rows, parts, [F.col("depth")]).select("conv", "depth", "length", "chars", begun)
    lengths = rows.where("depth = 1").select("conv", "length")
    if conversations is not None:
        silent = conversations.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("conv"), F.lit(0).cast("long").alias("length"))
        lengths = lengths.unionAll(silent).groupBy("conv").agg(F.max("length").alias("length"))
    none = lengths.select("conv", F.lit(0).cast("long").alias("depth"), "length", F.lit(0).cast("long").alias("chars"), F.lit(b"").alias("begun"))
    rows = work_table(rows.unionAll(none), "beginnings")

    convs = F.count("*").alias("n_convs")
    nodes = rows.groupBy("begun", "depth").agg(F.min("conv").alias("chain"), convs, F.sum(F.col("length") - F.col("depth") + 1).alias("weight"), F.max("chars").alias("chars"))
    nodes = work_table(nodes, "trie-nodes")
    frequent = F.col("n_convs") * FREQUENT_ONE_IN > (nodes.agg(F.sum("n_convs")).first()[0] or 0)
    held = nodes.select("begun", "chain", "weight", frequent.alias("frequent"))
    common = F.broadcast(held.where("frequent").drop("frequent"))
    paths = rows.join(common, "begun").unionByName(rows.join(common, "begun", "left_anti").join(held.where("not frequent").drop("frequent"), "begun"))
    paths = work_table(paths.select("conv", "depth", "length", "chain", "weight"), "trie-paths")

    parents = paths.select(F.col("conv").alias("chain"), (F.col("depth") + 1).alias("depth"), F.col("chain").alias("parent_chain"), F.col("weight").alias("parent_weight"))
    nodes = work_table(nodes.drop("begun").join(parents, ["chain", "depth"], "left"), "trie-edges")
    above = F.when(F.col("parent_chain").isNotNull(), F.col("depth") - 1)
    items = nodes.select(
        F.col("chain").alias("a"), F.col("depth").alias("b"), F.col("parent_chain").alias("parent_a"), above.alias("parent_b"), "chain", "weight", "parent_chain", "parent_weight",
        (F.col("weight") == F.col("n_convs")).cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"),
    )
    totals = _roll_up(items, paths, PIECE_TURNS).toDF("chain", "depth", "n_leaves", "saved_tokens")
    children = nodes.where("parent_chain is not null").groupBy(F.col("parent_chain").alias("chain"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("n_children"))
    found = nodes.join(totals, ["chain", "depth"]).join(children, ["chain", "depth"], "left").join(_digests(paths.where("depth = length").select("conv", "chain", "depth")), ["chain", "depth"], "left")
    return found.select(
        F.col("chain").alias("conv_id"), "depth", F.col("parent_chain").alias("parent_conv_id"), "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )
