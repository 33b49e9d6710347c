from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline
from tests_prose import prose


def test_each_stage_acts_and_clean_documents_stay(spark, tmp_path, documents):
    rng = random.Random(11)
    item = prose(rng, 30)
    clean = [prose(rng, 120) for _ in range(60)]
    texts = [*clean, clean[0], clean[1] + " end", None, "123 !!", f"{clean[2]} {item} {prose(rng, 120)}", item]
    docs = documents(texts)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    stages, kept = dict(corpus_pipeline.STAGES), docs
    after = {}
    for name, stage in stages.items():
        kept = stage(spark, kept, str(tmp_path))
        after[name] = {r["doc_id"]: r for r in kept.collect()}
        if name != "sharding":
            assert kept.columns == docs.columns
    assert set(after["language ID"]) == set(range(66)) - {62, 63}
    assert set(after["near duplicates"]) == set(range(60)) | {64, 65}
    left = after["benchmark decontamination"]
    assert set(left) == set(range(60)) | {64}
    assert item not in left[64]["text"] and all(left[i]["text"] == texts[i] for i in range(60))
    assert set(after["sharding"]) == set(left)  # one source: everything is taken once
    final = corpus_pipeline.run(spark, str(tmp_path))
    assert {r["doc_id"]: r["shard"] for r in final.collect()} == {i: r["shard"] for i, r in after["sharding"].items()}


def test_empty_table(spark, tmp_path, documents):
    documents([]).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_columns_with_clashing_names_stay(spark, tmp_path, documents):
    rng = random.Random(3)
    texts = [prose(rng, 80) for _ in range(20)]
    docs = documents([*texts, texts[0]]).withColumns({"copies": F.lit("mine"), "shard": F.lit("own"), "Shard_": F.lit(1)})
    docs.unionByName(docs.limit(1)).write.parquet(f"{tmp_path}/documents.parquet")  # one row is there twice
    spark.createDataFrame([], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(20))
    assert all((r["copies"], r["shard"], r["Shard_"]) == ("mine", "own", 1) and 0 <= r["shard__"] < 8 for r in rows)
