from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from devicelens.llm.mixing import mix_documents, plan_mix, water_fill
from devicelens.llm.nearest import nearest_vectors
from tests.llm.samples import SCHEMA, odd_documents, odd_texts, words


def test_targets_never_exceed_the_cap():
    found = water_fill({"a": 100, "b": 1000, "c": 10, None: 50}, (3.0, 1.0, 2.0), 1500, 2)
    assert found == {"a": 200.0, "c": 20.0, None: 100.0, "b": 1180.0}


def test_flow_shares_overlapping_documents_before_it_repeats_any():
    mix = plan_mix({("a",): 100, ("a", "b"): 100, ("b",): 0}, weights=(1.0,), share=1.0)
    assert mix.targets == {"a": 100.0, "b": 100.0}
    assert mix.taken == {("a",): 100.0, ("a", "b"): 100.0, ("b",): 0.0}


def test_mix_comes_near_its_targets(spark):
    docs = odd_documents(spark)
    found, mix = mix_documents(docs, F.array("source"))
    rows = found.collect()
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert len(rows) == docs.count()
    assert all(r["size"] == len(words(texts[r["doc_id"]])) and 0 <= r["copies"] <= 2 for r in rows)
    for source, target in mix.targets.items():
        own = [r for r in rows if r["sources"] == [source]]
        least = min(r["copies"] for r in own)
        left = target - sum(r["size"] * r["copies"] for r in own)
        assert left > -1
        # Whatever could still be taken once more is too large for what is left.
        assert left < 1 or all(r["size"] > left for r in own if r["copies"] == least and r["size"])
    assert sorted(map(str, rows)) == sorted(map(str, mix_documents(docs.repartition(5), F.array("source"))[0].collect()))
    assert mix_documents(spark.createDataFrame([], SCHEMA), F.array("source"))[0].count() == 0


@pytest.mark.parametrize("tile_rows", [7, 1000])
def test_nearest_vectors_match_brute_force(spark, tile_rows):
    rng = random.Random(2)
    rows = [(i, [float(rng.randint(-9, 9)) / 8 for _ in range(6)]) for i in range(80)]
    rows += [(80 + i, rows[0][1]) for i in range(20)] + [(100, None), (120, []), (140, [0.0] * 6), (160, [1.0, None]), (180, [float("nan")] * 6), (200, [float("inf")] * 6), (220, [3.0])]
    table = spark.createDataFrame([*rows, rows[5]], "vec_id long, embedding array<float>").withColumn("id", F.lit("?"))
    usable = {i: v for i, v in rows if v and None not in v and any(v) and all(abs(x) < 1e30 for x in v)}
    expected = []
    for i in [i for i in usable if i % 20 == 0]:
        scores = sorted((-sum(a * b for a, b in zip(usable[i], v, strict=False)), j) for j, v in usable.items() if j != i)
        expected += [(i, rank + 1, j, -s) for rank, (s, j) in enumerate(scores[:10])]
    found = nearest_vectors(table, F.col("vec_id") % 20 == 0, k=10, tile_rows=tile_rows)
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert nearest_vectors(table.limit(0), F.lit(True)).count() == 0


def test_pipeline_stages(spark, small_dir):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizers")
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    clean = spark.read.parquet(f"{small_dir}/labels.parquet").where("quality = 1").join(docs, "doc_id").where("n_chars > 300").count()
    good = corpus_pipeline.keep_quality(spark, docs, small_dir).cache()
    assert good.join(spark.read.parquet(f"{small_dir}/labels.parquet").where("quality = 1"), "doc_id").count() > 0.95 * clean
    odd = docs.limit(0).unionAll(odd_documents(spark).select("doc_id", "text", "lang", "source", F.lit(1).cast("long")))
    for _, stage in corpus_pipeline.STAGES[1:-1]:
        assert stage(spark, odd, small_dir).columns == docs.columns
        assert stage(spark, odd.limit(0), small_dir).count() == 0
    kept = corpus_pipeline.drop_near_duplicates(spark, odd, small_dir)
    assert kept.count() == kept.select("doc_id").distinct().count() < odd.count()
    result = corpus_pipeline.run(spark, small_dir)
    assert result.where("round_trip").count() == result.count() > 0


def test_pipeline_keeps_rows_that_share_an_id_and_columns_of_any_name(spark):
    texts = [t for t in odd_texts() if t and len(t) > 50][:6]
    rows = [(1, texts[0], "first"), (1, texts[1], "second"), (1, texts[1], "second"), (2, texts[2], "a"), (3, texts[2], "b"), (None, texts[3], "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string").withColumn("n_chars", F.char_length("text").cast("long")).withColumn("removed", F.lit("mine"))
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted((r["text"] for r in left.collect())) == sorted(texts[:4])
    cut = corpus_pipeline.cut_repeats(spark, docs, "")
    assert cut.columns == docs.columns
    assert sorted((str(r["doc_id"]), r["kept"], r["removed"]) for r in cut.collect()) == sorted((str(i), name, "mine") for i, _, name in rows)
