"""The corpus pipeline over the synthetic tables, stage by stage."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_stages_keep_columns_and_take_effect(spark, data_root, table_set, tmp_path):
    folder = os.path.join(data_root, table_set)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    schema, before = docs.schema, docs.count()
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, folder).write.parquet(str(tmp_path / str(number)))
        docs = spark.read.parquet(str(tmp_path / str(number)))
        if number < 4:
            assert docs.schema == schema, name
            after = docs.count()
            assert after == before if name == "line dedup" else 0 < after < before, name
            assert stage(spark, docs.limit(0), folder).count() == 0
            before = after
    assert docs.count() == before and docs.where("not restored").count() == 0


def test_run_returns_the_last_stage(spark, data_root):
    got = corpus_pipeline.run(spark, os.path.join(data_root, "sf0.001"))
    assert got.columns == ["doc_id", "n_pieces", "pieces", "restored"] and got.count() > 100
