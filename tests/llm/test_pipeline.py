"""The pipeline's stages in turn on made-up tables."""

import os

import pytest

import corpus_pipeline
from ledgerlake.llm.common import stored
from tests.llm.rows import documents


def test_stages(spark, scratch_dir):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    docs = documents(spark).select("doc_id", "text", "lang", "source", "n_chars")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(20)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    current, kept = docs, {}
    for name, stage in corpus_pipeline.STAGES:
        current = stored(stage(spark, current, scratch_dir), "stage")
        kept[name] = {r.doc_id for r in current.select("doc_id").collect()}
        if name != "packing":
            assert current.columns == docs.columns
    assert len(kept["toxicity"]) == len(kept["line dedup"]) == docs.select("doc_id").distinct().count()
    assert {100, 101, 102, 103} & kept["similar documents"] == {100}
    assert kept["packing"] == kept["source mix"] <= kept["similar documents"]
