import corpus_pipeline
from tests.conftest import data_dir


def test_every_stage_keeps_what_it_should(spark):
    source = data_dir("sf0.001")
    docs = spark.read.parquet(f"{source}/documents.parquet")
    before = docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, source)
        assert kept.columns == docs.columns
        docs = kept
    assert 0 < docs.count() < 3 * before


def test_run_encodes_the_mix(spark):
    encoded = corpus_pipeline.run(spark, data_dir("sf0.001"))
    assert encoded.columns == ["doc_id", "ids"] and encoded.count() > 50
