"""From raw documents to training data: filter, deduplicate, mix and encode a corpus, stage by stage.

Each stage's result is written before the next one reads it, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devicelens.llm import mixing, near_duplicates, pieces, quality, repeated_spans
from devicelens.sources.tables import read_table
from devicelens.sources.workspace import work_table


def keep_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that fail the repetition rules or the classifier fitted on the labelled ones."""
    return quality.keep_good_documents(docs, quality.fit_quality_model(docs, read_table(spark, base_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group that shares most five-word shingles.

    Rows that can't be told by their id stay: those without one, and different texts under one id.
    """
    groups = near_duplicates.near_duplicate_groups(docs)
    first = groups.where(F.col("doc_id") == F.col("component_id")).select("doc_id")
    mark = F.xxhash64("text")
    differing = docs.groupBy("doc_id").agg(F.min(mark).alias("low"), F.max(mark).alias("high")).where("low < high").select("doc_id")
    # The list of ids grows with the documents, so it is merged, not broadcast, however short it may be.
    kept = docs.join(first.unionAll(differing).hint("merge"), "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.unionAll(docs.where("doc_id is null"))


def cut_repeats(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut passages of 200 bytes or more that recur anywhere out of the texts; every document stays."""
    others = [c for c in docs.columns if c not in ("text", "n_chars")]
    packed = docs.select("text", F.struct(*others).alias("others"))
    found = repeated_spans.remove_repeats(packed, as_text=True).select("others.*", F.col("kept").alias("text"))
    return found.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Take each document as often as the mix of the sources says: not at all, once or twice."""
    mixed, _ = mixing.mix_documents(docs, F.array("source"))
    copies = mixed.where("copies > 0").groupBy("doc_id").agg(F.max("copies").alias("copies")).hint("merge")
    copies = copies.select(F.col("doc_id").alias("taken id"), F.sequence(F.lit(1), "copies").alias("taken copies"))
    taken = docs.join(copies, F.col("doc_id").eqNullSafe(F.col("taken id")))
    return taken.select(*docs.columns, F.explode("taken copies")).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Piece ids of every document, with sampled segmentations."""
    return pieces.encode_pieces(docs, pieces.default_model())


STAGES = [
    ("quality_rules", keep_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeats),
    ("source_mix", mix),
    ("encode", encode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents of ``base_dir``; the last one's result."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = work_table(stage(spark, docs, base_dir), name)
    return STAGES[-1][1](spark, docs, base_dir)
