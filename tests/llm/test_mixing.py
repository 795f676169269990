from collections import Counter

import pytest
from pyspark.sql.functions import lit

from listenlake.llm import mixing, queries
from listenlake.sources.inputs import create_dataframe
from tests.llm.corpus import make_documents, with_conflicting_columns, split_words
from tests.support import sorted_rows

SOURCES_SCHEMA = "source string, source_size long, weight double"
RATES_SCHEMA = "source string, rate double"


def test_weights_cycle_in_code_point_order_with_null_last(spark):
    names = ["", "B", "a", "src10", "src2", "～", "📺", None]
    sources = create_dataframe(
        spark, [(name, 1, 0.0) for name in reversed(names)], SOURCES_SCHEMA
    )
    weights = dict(
        sorted_rows(
            mixing.with_cyclic_weights(sources, [1, 2, 3]).select("source", "weight")
        )
    )
    assert [weights[name] for name in names] == [1, 2, 3, 1, 2, 3, 1, 2]


def test_excess_is_redistributed_until_no_target_exceeds_its_cap(spark):
    # "small" starts below its cap but exceeds it once the excess from "tiny" is redistributed.
    rows = [
        ("big", 890, 1.0),
        ("empty", 0, 1.0),
        ("small", 100, 1.0),
        ("tiny", 10, 1.0),
    ]
    targets = mixing.with_targets(create_dataframe(spark, rows, SOURCES_SCHEMA))
    assert sorted_rows(targets.select("source", "target", "rate")) == [
        ("big", 670.0, 670 / 890),
        ("empty", 0.0, 0.0),
        ("small", 300.0, 3.0),
        ("tiny", 30.0, 3.0),
    ]


def test_weighted_sources_are_capped_when_share_exceeds_capacity(spark):
    rows = [("a", 5, 1.0), ("b", 7, 2.0), ("unweighted", 9, None)]
    targets = mixing.with_targets(
        create_dataframe(spark, rows, SOURCES_SCHEMA), share=10
    )
    assert sorted_rows(targets.select("source", "rate")) == [
        ("a", 3.0),
        ("b", 3.0),
        ("unweighted", 0.0),
    ]


def test_resampling_uses_stochastic_rounding_independent_of_partitioning(spark):
    documents = spark.range(6_000).selectExpr(
        "id AS doc_id", "if(id < 4000, NULL, 'b') AS source"
    )
    sources = create_dataframe(spark, [(None, 2.25), ("b", 0.5)], RATES_SCHEMA)
    resampled = sorted_rows(mixing.resample_by_source(documents, sources))
    assert resampled == sorted_rows(
        mixing.resample_by_source(documents.repartition(3), sources)
    )
    assert resampled != sorted_rows(
        mixing.resample_by_source(documents, sources, seed=1)
    )
    assert Counter((source, copy_index) for _, source, copy_index in resampled) == {
        (None, 0): 4000,
        (None, 1): 4000,
        (None, 2): pytest.approx(1000, abs=90),
        ("b", 0): pytest.approx(1000, abs=70),
    }


def test_resampling_preserves_duplicates_null_ids_and_extra_columns(spark):
    rows = [(1, "a"), (1, "a"), (None, "a"), (2, "unlisted")]
    documents = create_dataframe(spark, rows, "doc_id long, source string")
    input_df = with_conflicting_columns(
        documents, "rate", "source_key", "copy_number", "copy"
    )
    resampled = mixing.resample_by_source(
        input_df, create_dataframe(spark, [("a", 2.0)], RATES_SCHEMA)
    )
    assert resampled.columns == input_df.columns
    assert sorted_rows(resampled.select("doc_id", "copy", "rate", "source_key")) == [
        (*row, "clutter", "clutter")
        for row in [(None, 0), (None, 1), (1, 0), (1, 0), (1, 1), (1, 1)]
    ]


@pytest.mark.parametrize("texts", [[], [None, "", " \n"]])
def test_corpus_without_words_produces_empty_mix(spark, texts):
    documents = make_documents(spark, texts).withColumn("source", lit("a"))
    sources = queries.source_targets(documents, queries.word_count("text"))
    assert mixing.resample_by_source(documents, sources).isEmpty()


def test_sample_source_sizes_are_within_tolerance_of_targets(spark, sample_dir):
    mix = queries.source_mix(spark, sample_dir).toPandas()
    texts = dict(
        sorted_rows(
            queries.read_table(spark, sample_dir, "documents").select("doc_id", "text")
        )
    )
    assert dict(zip(mix.doc_id, mix["size"], strict=True)) == {
        doc_id: len(split_words(text)) for doc_id, text in texts.items()
    }
    assert (mix.taken <= 3 * mix["size"]).all()
    assert mix.groupby("source").target.first().sum() == pytest.approx(
        mix["size"].sum()
    )
    for _, group in mix.groupby("source"):
        max_stddev = (group["size"] ** 2).sum() ** 0.5 / 2
        assert abs(group.taken.sum() - group.target.iloc[0]) < 3 * max_stddev
