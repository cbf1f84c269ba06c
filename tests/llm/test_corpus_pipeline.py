import corpus_pipeline
from tests.conftest import data_dir


def test_stages_keep_the_columns_and_encode_what_is_left(spark):
    folder = data_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    texts = {r.doc_id: r.text for r in docs.collect()}
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == docs.columns
    rows = corpus_pipeline.run(spark, folder).collect()
    assert 0.5 * len(texts) < len(rows) < len(texts)
    assert all(r.text == texts[r.doc_id] and r.n_tokens * 4 == len(r.ids) for r in rows)
