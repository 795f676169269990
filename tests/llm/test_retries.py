"""Test that retrying tasks after a late failure does not change the results."""

from datetime import UTC, datetime

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, udf

import corpus_pipeline
from listenlake.llm.language_model import score_texts
from listenlake.llm.warc_captures import build_response_records
from listenlake.llm.warc_files import read_archives, write_archives
from listenlake.session import run_concurrently
from listenlake.sources.inputs import create_dataframe
from listenlake.sources.scratch import materialize
from tests.llm.corpus import DOCUMENTS_SCHEMA, replace_words, generate_text
from tests.support import assert_tables_equal, fail_first_task_attempt, sorted_rows


@pytest.fixture(scope="module")
def documents(spark):
    rows = [
        (n, generate_text(n, 100, lang), lang, f"s{n % 3}")
        for n, lang in enumerate(9 * ["en", "de"])
    ]
    rows += [
        (20, rows[0][1], "en", None),
        (21, replace_words(rows[1][1], 7), "de", "s0"),
    ]
    rows += [(22, None, None, None), (23, generate_text(23, 20_000), "en", "s1")]
    return materialize(create_dataframe(spark, rows, DOCUMENTS_SCHEMA).repartition(3))


def assert_retry_safe(documents, job):
    runs = [
        lambda: job(fail_first_task_attempt(documents)).toArrow(),
        lambda: job(documents).toArrow(),
    ]
    retried, baseline = run_concurrently(documents.sparkSession, runs)
    assert baseline.num_rows > 0
    assert_tables_equal(retried, baseline)


def test_rows_come_only_from_second_attempts(documents):
    attempt_udf = udf(lambda doc_id: TaskContext.get().attemptNumber(), "int")
    assert sorted_rows(
        fail_first_task_attempt(documents).select(attempt_udf("doc_id"))
    ) == documents.count() * [(1,)]


@pytest.mark.parametrize("name", dict(corpus_pipeline.PIPELINE_STAGES))
def test_pipeline_stage_is_retry_safe(spark, documents, name):
    stage = dict(corpus_pipeline.PIPELINE_STAGES)[name]
    assert_retry_safe(documents, lambda df: stage(spark, df, ""))


def test_language_model_counts_each_token_exactly_once(documents):
    assert_retry_safe(documents, lambda df: score_texts(df, col("doc_id") < 3))


def test_archives_contain_each_record_exactly_once(documents, tmp_path):
    pages = fail_first_task_attempt(documents).selectExpr(
        "doc_id AS page_id", "'x' AS url", "text AS html"
    )
    records = build_response_records(pages, datetime(2025, 3, 1, tzinfo=UTC))
    archived_records = read_archives(
        write_archives(records, str(tmp_path), archive_bytes=5_000)
    )
    record_ids = sorted_rows(archived_records.select("record_id"))
    assert len(set(record_ids)) == len(record_ids) == documents.count()
