"""From raw documents to a tokenised training mix, in five stages.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but
the last preserve their input columns. Every stage returns an empty table for empty input.

    spark-submit corpus_pipeline.py <folder with documents.parquet> <output folder>
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from listenlake.llm.columns import word_count
from listenlake.llm.language_id import (
    has_letter,
    identify_language,
    train_language_model,
)
from listenlake.llm.mixing import resample_by_source
from listenlake.llm.near_duplicates import drop_near_duplicates
from listenlake.llm.quality_cascade import apply_quality_rules
from listenlake.llm.queries import read_table, source_targets, with_token_checksums
from listenlake.session import build_session
from listenlake.sources.scratch import MaterializationScope

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or scores below `MIN_LANGUAGE_SCORE`.

    The top language must be at least as likely as all others combined, which excludes unseen
    scripts and random letters. The model is trained on the documents' own language labels. Without
    labels, only the null and letter checks apply.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs.filter(has_letter(col("text")))
    predictions = identify_language(_select_with_document_struct(docs, "text"), model)
    return predictions.filter(col("score") >= MIN_LANGUAGE_SCORE).select("document.*")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule. Null and empty texts count as too short."""
    return (
        apply_quality_rules(_select_with_document_struct(docs, "text"))
        .filter("kept")
        .select("document.*")
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group.

    Identical rows are reduced to one. A row with a null id is kept only if none of its duplicates
    has an id. Null and empty texts form a single group.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents so that each source has its target share of words.

    Null counts as a source. Upsampled documents keep their original id.
    """
    targets = source_targets(docs, word_count("text"))
    return resample_by_source(
        _select_with_document_struct(docs, "doc_id", "source"), targets
    ).select("document.*")


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with token ids and their checksums, treating null text as empty."""
    return with_token_checksums(docs).drop("text")


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_good_quality),
    ("near_duplicates", keep_one_of_each),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    with MaterializationScope() as scope:
        for _, stage in PIPELINE_STAGES:
            docs = scope.advance(docs, stage(spark, docs, sf_dir))
        return scope.hand_over(docs)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the tokenised mix")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)


def _select_with_document_struct(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Select `input_cols` plus the full row as a `document` struct, so it is not overwritten."""
    return docs.select(*input_cols, struct("*").alias("document"))


if __name__ == "__main__":
    main()
