"""Mixing overlapping sources to target weights: a min-cost flow sets how much of which documents to take.

Documents with the same sources form one pattern. Each pattern can give its words once for nothing and once more at a
cost, so that repeats come last; the flow routes these words to the sources' quotas. Seeded documents then fill what
the flow takes from each pattern.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from devicelens.sources.tables import read_table
from devicelens.sources.workspace import ship_package, work_table

#: Weights of the sources in order of their names, repeating.
WEIGHTS = (3.0, 1.0, 2.0)
#: Words of the mix as a share of all words, and how often one document may be taken.
SHARE = 1.5
MAX_COPIES = 2
SEED = 29
#: Documents of one pattern that are chosen one by one, on average; whole blocks of this size come before them.
BLOCK_ROWS = 5000
WORD = r"[^\x20\x09-\x0D]+"


@dataclass
class Mix:
    """Words per source, its target, and the words to take from each pattern of sources."""

    sizes: dict[str | None, int]
    targets: dict[str | None, float]
    taken: dict[tuple[str | None, ...], float]


def water_fill(sizes: dict, weights: Sequence[float], total: float, most: float) -> dict:
    """Share ``total`` by weight; what exceeds ``most`` times a source's size goes to the others by weight."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    targets: dict = {}
    while len(targets) < len(order):
        rest = total - sum(targets.values())
        unit = rest / sum(w for s, w in weight.items() if s not in targets)
        full = [s for s in order if s not in targets and unit * weight[s] > most * sizes[s]]
        targets |= {s: float(most * sizes[s]) for s in full} or {s: unit * w for s, w in weight.items() if s not in targets}
    return targets


def min_cost_flow(arcs: list[tuple], source, sink) -> list[float]:
    """Flow on each arc (tail, head, capacity, cost) of the cheapest largest flow, by shortest augmenting paths."""
    left = [x for _, _, capacity, _ in arcs for x in (capacity, 0.0)]
    ends = [x for tail, head, _, _ in arcs for x in (head, tail)]
    costs = [x for _, _, _, cost in arcs for x in (cost, -cost)]
    leaving: dict = {}
    for i in range(len(ends)):
        leaving.setdefault(ends[i ^ 1], []).append(i)
    least = 1e-9 * max([1.0, *left])
    while True:
        best, came, queue = {source: 0.0}, {}, [source]
        for node in queue:
            for i in leaving.get(node, ()):
                cost = best[node] + costs[i]
                if left[i] > least and cost < best.get(ends[i], float("inf")) - 1e-12:
                    best[ends[i]], came[ends[i]] = cost, i
                    queue.append(ends[i])
        if sink not in best:
            return left[1::2]
        path, node = [], sink
        while node != source:
            path.append(came[node])
            node = ends[came[node] ^ 1]
        amount = min(left[i] for i in path)
        for i in path:
            left[i] -= amount
            left[i ^ 1] += amount


def plan_mix(patterns: dict[tuple, int], weights: Sequence[float] = WEIGHTS, share: float = SHARE, most: int = MAX_COPIES) -> Mix:
    """Targets for each source and the words that each pattern gives to reach them with as few repeats as can be."""
    sizes: dict = {}
    for pattern, words in patterns.items():
        for source in pattern:
            sizes[source] = sizes.get(source, 0) + words
    targets = water_fill(sizes, weights, share * sum(patterns.values()), most) if sizes else {}
    arcs = [(("source", s), "end", target, 0.0) for s, target in targets.items()]
    first = len(arcs)
    for pattern, words in patterns.items():
        arcs += [("start", ("pattern", pattern), float(words), float(copy)) for copy in range(most)]
    arcs += [(("pattern", p), ("source", s), float("inf"), 0.0) for p in patterns for s in p]
    finite = sum(arc[2] for arc in arcs if arc[2] != float("inf"))
    flow = min_cost_flow([(a, b, min(c, finite), cost) for a, b, c, cost in arcs], "start", "end")
    taken = {p: sum(flow[first + i * most : first + (i + 1) * most]) for i, p in enumerate(patterns)}
    return Mix(sizes, targets, taken)


def choose_documents(sized: DataFrame, mix: Mix, seed: int = SEED, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``sized`` (``id``, ``sources``, ``size``) with ``copies``: how often the mix takes each document.

    Documents come in a seeded order, in blocks; the block in which a pattern's quota ends is filled one by one with
    those that still fit, so that the quota is missed by less than its smallest document left over.
    """
    spark = sized.sparkSession
    ship_package(spark)
    totals = sized.groupBy("sources").agg(F.sum("size").alias("words"), F.ceil(F.count("*") / block_rows).alias("blocks"))
    quota = spark.createDataFrame([(list(p), float(x)) for p, x in mix.taken.items()], "sources array<string>, quota double")
    quota = quota.withColumn("pattern", F.to_json("sources")).drop("sources")
    totals = totals.withColumn("pattern", F.to_json("sources")).drop("sources").join(F.broadcast(quota), "pattern")
    whole = F.when(F.col("words") > 0, F.floor((F.col("quota") + 0.5) / F.col("words"))).otherwise(0).cast("int")
    totals = totals.withColumn("whole", whole).withColumn("quota", F.col("quota") - F.col("whole") * F.col("words"))

    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("id").cast("string")), F.lit(1 << 40))
    drawn = sized.withColumn("pattern", F.to_json("sources")).join(F.broadcast(totals), "pattern").withColumn("draw", draw)
    drawn = drawn.withColumn("block", F.floor(F.col("draw") / (1 << 40) * F.col("blocks")).cast("long"))
    blocks = drawn.groupBy("pattern", "block").agg(F.sum("size").alias("words"), F.max("quota").alias("quota"))
    before = F.sum("words").over(Window.partitionBy("pattern").orderBy("block")) - F.col("words")
    last = blocks.withColumn("left", F.col("quota") - before).where("left > 0")
    last = last.groupBy("pattern").agg(F.max("block").alias("last"), F.min("left").alias("left"))
    # One row for each pattern, as many as the plan has.
    drawn = drawn.join(F.broadcast(last), "pattern", "left")
    inside = F.coalesce(F.col("block") == F.col("last"), F.lit(False))
    plain = drawn.where(~inside).withColumn("copies", F.col("whole") + F.coalesce((F.col("block") < F.col("last")).cast("int"), F.lit(0)))

    def fill(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["draw", "id", "size"])
        left, extra = rows["left"].iloc[0] + 0.5, []
        for size in rows["size"]:
            extra.append(int(size <= left))
            left -= size * extra[-1]
        return rows.assign(copies=rows["whole"] + extra)[["id", "sources", "size", "copies"]]

    columns = ["id", "sources", "size", "copies"]
    schema = f"id {sized.schema['id'].dataType.simpleString()}, sources array<string>, size long, copies int"
    filled = drawn.where(inside).groupBy("pattern").applyInPandas(fill, schema)
    return plain.select(columns).unionAll(filled)


def mix_documents(docs: DataFrame, sources: Column, key: str = "doc_id", text: str = "text") -> tuple[DataFrame, Mix]:
    """``key``, ``sources``, ``size`` in words and ``copies`` of every document, and the plan behind them.

    ``sources`` gives each document's sources as an array; null is a source of its own. A null or empty text has no
    words and is taken like the others of its pattern. Repeated keys are drawn together. Other columns are ignored.
    The number of patterns must be small enough to plan on one machine; that of documents need not be.
    """
    size = F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
    sized = work_table(docs.select(F.col(key).alias("id"), F.array_sort(F.array_distinct(sources)).alias("sources"), size.alias("size")), "sizes")
    patterns = {tuple(r["sources"]): r["words"] for r in sized.groupBy("sources").agg(F.sum("size").alias("words")).orderBy("sources").collect()}
    mix = plan_mix(patterns)
    return choose_documents(sized, mix).withColumnRenamed("id", key), mix


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document go into a mix of the sources."""
    docs = read_table(spark, base_dir, "documents")
    mixed, mix = mix_documents(docs, F.array("source"))
    sources = spark.createDataFrame([([s], n, mix.targets[s]) for s, n in mix.sizes.items()], "sources array<string>, source_size long, target double")
    sources = sources.withColumn("pattern", F.to_json("sources")).drop("sources")
    return mixed.withColumn("pattern", F.to_json("sources")).join(F.broadcast(sources), "pattern").select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"
    )
