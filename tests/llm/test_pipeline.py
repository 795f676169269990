import hashlib

import pytest

import corpus_pipeline
from listenlake.sources.inputs import create_dataframe
from listenlake.sources.scratch import materialize
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    replace_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import sorted_rows


def test_each_stage_processes_previous_stage_output(spark):
    clean = [
        (
            n,
            generate_text(n, 100, "de" if n % 2 else "en"),
            "de" if n % 2 else "en",
            "a",
        )
        for n in range(24)
    ]
    clean += [
        (24, generate_text(24, 100), None, None),
        (25, generate_text(25, 100), None, None),
    ]
    unknown_language = [
        (30, None, "en", "a"),
        (31, "", None, None),
        (32, "1 2 3 " * 50, "en", "a"),
    ]
    low_quality = [
        (40, generate_text(40, 10), "en", "a"),
        (41, generate_text(41).replace(" ", " ## "), "en", "a"),
    ]
    duplicates = [
        (50, clean[0][1], "en", "b"),
        (51, replace_words(clean[1][1], 7), None, "b"),
    ]
    documents = create_dataframe(
        spark,
        [*clean, *unknown_language, *low_quality, *duplicates, *duplicates],
        DOCUMENTS_SCHEMA,
    )
    stage_df = documents = with_conflicting_columns(
        documents, "document", "score", "kept", "copy", "rate"
    )

    ids_by_stage = []
    for _, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        stage_df = materialize(stage(spark, stage_df, ""))
        assert stage_df.columns == documents.columns
        assert set(sorted_rows(stage_df)) <= set(sorted_rows(documents))
        ids_by_stage.append(
            [doc_id for (doc_id,) in sorted_rows(stage_df.select("doc_id"))]
        )
    clean_ids = list(range(26))
    assert ids_by_stage[:3] == [
        [*clean_ids, 40, 41, 50, 50, 51, 51],
        [*clean_ids, 50, 50, 51, 51],
        clean_ids,
    ]
    assert ids_by_stage[3][-6:] == [24, 24, 24, 25, 25, 25]
    assert 15 < len(ids_by_stage[3][:-6]) < 24

    tokenised = corpus_pipeline.PIPELINE_STAGES[-1][1](spark, stage_df, "")
    assert sorted_rows(tokenised.select("doc_id", "decoded_sha256")) == [
        (doc_id, hashlib.sha256(clean[doc_id][1].encode()).hexdigest())
        for doc_id in ids_by_stage[3]
    ]


@pytest.mark.parametrize("table", [[], [(None, generate_text(1, 30_000), None, None)]])
def test_run_handles_empty_input_and_single_long_unlabelled_document(
    spark, tmp_path, table
):
    create_dataframe(spark, table, DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).filter(
        "n_tokens > 30000"
    ).count() == len(table)
