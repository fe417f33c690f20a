"""The corpus pipeline on the small folder."""

import os

import corpus_pipeline
from tenderflow.llm.common import read


def test_stages_keep_the_columns_of_documents(spark, data_root):
    folder = os.path.join(data_root, "odd")
    docs = read(spark, folder, "documents")
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns
        assert docs.count() > 500


def test_pipeline_of_an_empty_table(spark, data_root, scratch_dir):
    read(spark, os.path.join(data_root, "odd"), "documents").limit(0).write.parquet(os.path.join(scratch_dir, "documents.parquet"))
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0
