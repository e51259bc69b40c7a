"""The corpus pipeline on odd rows and on an empty table."""

import corpus_pipeline


def test_stages_keep_columns_and_accept_odd_rows(spark, odd_docs, no_docs):
    for docs in (odd_docs, no_docs):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, docs, "").columns == docs.columns
        assert corpus_pipeline.STAGES[-1][1](spark, docs, "").count() == docs.count()


def test_run_gives_ids_of_cleaned_documents(spark, data_root):
    got = corpus_pipeline.run(spark, f"{data_root}/sf0.001")
    assert 0 < got.count() and got.filter("n_tokens != size(ids)").count() == 0
