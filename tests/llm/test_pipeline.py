import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from molclaim.llm.bpe import Tokenizer
from molclaim.llm.tables import SCHEMAS
from molclaim.runtime.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    apply_random_edits,
    generate_text,
    read_sample_rows,
)
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    create_dataframe,
    table_to_rows,
)


@pytest.fixture(scope="module")
def planted(tmp_path_factory):
    """Return synthetic document rows and a directory containing the labels and benchmark tables.

    IDs start at 100 for clean text, 200 for junk, 300 for duplicates and 400 for benchmark contamination.
    """
    benchmark_text = generate_text(30, 1)
    rows = [
        *((doc_id, generate_text(150, doc_id)) for doc_id in range(100, 160)),
        *(
            (doc_id, generate_text(150, doc_id).upper().replace(" ", "!! "))
            for doc_id in range(200, 240)
        ),
        *(
            (300, generate_text(150, 100)),
            (301, apply_random_edits(generate_text(150, 101), 2, 1)),
            (102, generate_text(150, 102)),
        ),
        *(
            (400, f"{generate_text(90, 400)} {benchmark_text}"),
            (
                401,
                f"{apply_random_edits(benchmark_text, 4, 1)} {generate_text(90, 401)}",
            ),
        ),
    ]
    labels = [
        (doc_id, int(doc_id < 200), 0)
        for doc_id in (*range(100, 140), *range(200, 230), *range(1, 7))
    ]
    data_dir = tmp_path_factory.mktemp("tables")
    pq.write_table(
        create_arrow_table(labels, SCHEMAS["labels"]), data_dir / "labels.parquet"
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [benchmark_text]}),
        data_dir / "benchmark.parquet",
    )
    return [(*row, None, None, None) for row in (*rows, *EDGE_CASE_ROWS)], str(data_dir)


def test_each_stage_filters_expected_rows_and_preserves_schema(spark, planted):
    rows, data_dir = planted
    docs = create_dataframe(spark, rows, SCHEMAS["documents"]).selectExpr(
        "*", "1 AS key", "2 AS expected_grade", "3 AS n_tokens"
    )
    expected_ids = sorted(doc_id for doc_id, *_ in rows if (doc_id or 0) >= 100)
    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES, (range(200, 240), (102, 300, 301), (400, 401))
    ):
        filtered_docs = materialize(stage(spark, docs, data_dir))
        assert filtered_docs.dtypes == docs.dtypes
        docs = filtered_docs
        for doc_id in removed_ids:
            expected_ids.remove(doc_id)
        assert sorted(table_to_rows(docs.where("doc_id >= 100"), "doc_id", "key")) == [
            (doc_id, 1) for doc_id in expected_ids
        ]
    assert sorted(table_to_rows(docs.where("doc_id BETWEEN 1 AND 6"), "doc_id")) == [
        (1,),
        (4,),
        (5,),
        (6,),
        (6,),
    ]
    encoded = corpus_pipeline.tokenize(spark, docs, data_dir)
    assert (
        table_to_rows(encoded.selectExpr("round_trips AND n_tokens = size(token_ids)"))
        == [(True,)] * docs.count()
    )


def test_output_is_unchanged_when_every_write_task_is_retried(
    spark, planted, lose_first_attempts
):
    rows, data_dir = planted
    pq.write_table(
        create_arrow_table(rows, SCHEMAS["documents"]), f"{data_dir}/documents.parquet"
    )
    expected = table_to_rows(corpus_pipeline.run(spark, data_dir))
    tracker = spark.sparkContext.statusTracker()
    previous_job_ids = set(tracker.getJobIdsForGroup())
    lose_first_attempts()
    assert_same_rows(table_to_rows(corpus_pipeline.run(spark, data_dir)), expected)
    jobs = map(tracker.getJobInfo, set(tracker.getJobIdsForGroup()) - previous_job_ids)
    assert sum(
        tracker.getStageInfo(max(job.stageIds)).numFailedTasks for job in jobs
    ) > len(corpus_pipeline.STAGES)


def test_empty_input_returns_no_rows(spark, planted):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(
            spark, create_dataframe(spark, [], SCHEMAS["documents"]), planted[1]
        ).isEmpty()


def test_pipeline_end_to_end_on_sample_corpus(spark, data_root):
    encoded = corpus_pipeline.run(spark, f"{data_root}/sf0.01").toArrow()
    decoded = (
        Tokenizer.load().decode(encoded["token_ids"].combine_chunks()).cast(pa.string())
    )
    output_by_id = dict(zip(encoded["doc_id"].to_pylist(), decoded.to_pylist()))
    assert output_by_id.items() <= set(
        read_sample_rows(data_root, "documents", "doc_id", "text")
    )
    assert 600 < len(output_by_id) == len(set(output_by_id.values()))
    assert not any(
        benchmark_text in text
        for (benchmark_text,) in read_sample_rows(data_root, "benchmark", "text")
        for text in output_by_id.values()
    )
    assert (
        sum(
            doc_id in output_by_id
            for doc_id, high_quality, toxic in read_sample_rows(data_root, "labels")
            if toxic or not high_quality
        )
        <= 2
    )
