"""The corpus pipeline keeps good documents once and loses nothing else."""

import corpus_pipeline
from conftest import data_dir


def test_pipeline_stages(spark):
    folder = data_dir("odd")
    docs = spark.read.parquet(folder + "/documents.parquet")
    columns, left = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == columns, name
        assert 0 < docs.count() <= left, name
        left = docs.count()
    result = corpus_pipeline.run(spark, folder)
    assert result.count() == left
    assert corpus_pipeline.STAGES[0][1](spark, docs.limit(0), folder).count() == 0
