"""Verdicts on page addresses: rules first, then trust and distrust that spread along the links between hosts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from devicelens.sources.tables import read_table
from devicelens.sources.workspace import work_table

#: Host and path of the pages that a rule covers, and its verdict.
RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))
DAMPING = 0.85
STEPS = 12
#: A host is blocked if distrust is more than this share of all that reaches it.
MAX_DISTRUST = 0.5
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
LINK = r"(?i)<a\s(?:[^>]*?\s)?href\s*=\s*[\"']?\s*(?:https?:)?//([^/?#\"'\s>]+)"


def host_of(url: Column) -> Column:
    return F.translate(F.coalesce(F.regexp_extract(url, ADDRESS, 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that covers the address, with its verdict; null if there is none."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        at = rule.index("/")
        covered = ((host == rule[:at]) | host.endswith("." + rule[:at])) & path.startswith(rule[at:])
        found = F.when(covered, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def host_trust(links: DataFrame, seeds: DataFrame, steps: int = STEPS, damping: float = DAMPING) -> DataFrame:
    """``host``, ``trust`` and ``distrust``: personalised PageRank of both kinds.

    ``links`` has ``source``, ``target`` and ``n``; ``seeds`` has ``kind`` (trust or distrust) and ``host``. Trust flows
    from trusted hosts to those they link to, distrust from blocked hosts back to those that link to them. What reaches
    a host without further links stays there.
    """
    ways = links.select(F.lit("trust").alias("kind"), F.col("source").alias("host"), F.col("target").alias("to"), "n").unionAll(
        links.select(F.lit("distrust").alias("kind"), F.col("target").alias("host"), F.col("source").alias("to"), "n")
    )
    total = ways.groupBy("kind", "host").agg(F.sum("n").alias("total"))
    ways = work_table(ways.join(total, ["kind", "host"]).select("kind", "host", "to", (F.col("n") / F.col("total")).alias("share")), "ways")
    count = seeds.groupBy("kind").agg(F.count("*").alias("seeds"))
    start = work_table(seeds.join(F.broadcast(count), "kind").select("kind", "host", (1 / F.col("seeds")).alias("rank")), "seeds")
    rank = start
    for step in range(1, steps + 1):
        moved = ways.join(rank, ["kind", "host"]).select("kind", F.col("to").alias("host"), (damping * F.col("share") * F.col("rank")).alias("rank"))
        rank = moved.unionAll(start.withColumn("rank", (1 - damping) * F.col("rank"))).groupBy("kind", "host").agg(F.sum("rank").alias("rank"))
        if step % 4 == 0:
            rank = work_table(rank, "rank")
    of = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("rank"))), F.lit(0.0)).alias(kind)
    return rank.groupBy("host").agg(of("trust"), of("distrust"))


def judge_pages(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, key: str = "page_id", url: str = "url", markup: str = "html") -> DataFrame:
    """``key``, ``host``, ``path``, the deciding ``rule`` (or null), ``verdict``, and the host's ``trust`` and ``distrust``.

    The longest fitting rule decides. Hosts with most pages allowed by rules are trusted and those with most blocked are
    not; other pages are judged by what reaches their host over the links in ``markup``, and allowed if nothing does.
    A null address, or one without ``://``, has an empty host and path. Null markup has no links. Every row gets a result.
    """
    judged = pages.select(F.col(key).alias("id"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"), F.col(markup).alias("html"))
    judged = judged.withColumn("match", matching_rule(F.col("host"), F.col("path"), rules))
    targets = F.regexp_extract_all("html", F.lit(LINK), F.lit(1))
    links = judged.where("host != '' and html is not null").select(F.col("host").alias("source"), F.explode(targets).alias("target"))
    links = links.withColumn("target", F.translate("target", UPPER, LOWER)).where("source != target")
    links = links.groupBy("source", "target").agg(F.count("*").alias("n"))
    share = lambda verdict: F.count_if(F.col("match.verdict") == verdict) / F.count("*")
    hosts = judged.where("host != ''").groupBy("host").agg(share("allow").alias("allowed"), share("block").alias("blocked"))
    seeds = hosts.where("allowed > 0.5 or blocked > 0.5").select(F.when(F.col("allowed") > 0.5, "trust").otherwise("distrust").alias("kind"), "host")
    found = judged.drop("html").join(host_trust(links, seeds), "host", "left")
    distrusted = F.col("distrust") > MAX_DISTRUST * (F.col("trust") + F.col("distrust"))
    return found.select(
        F.col("id").alias(key),
        "host",
        "path",
        F.col("match.rule").alias("rule"),
        F.coalesce("match.verdict", F.when(distrusted, "block").otherwise("allow")).alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"),
        F.coalesce("distrust", F.lit(0.0)).alias("distrust"),
    )


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allow or block every page by its address and its host's links."""
    return judge_pages(read_table(spark, base_dir, "pages"))
