"""Corpus operators applied to a directory of Parquet tables with their production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, monotonically_increasing_id, sha2

from listenlake.llm import bpe, mixing
from listenlake.llm.chat import render_speaker_examples
from listenlake.llm.columns import in_fold, word_count
from listenlake.llm.language_id import identify_language, train_language_model
from listenlake.llm.language_model import score_texts
from listenlake.llm.near_duplicates import find_duplicate_clusters
from listenlake.llm.neighbours import nearest_neighbours
from listenlake.llm.quality_cascade import REPETITIVE, TOO_SHORT, apply_quality_rules
from listenlake.llm.url_filter import UrlRule, filter_urls
from listenlake.sources.location import Location
from listenlake.sources.scratch import materialize

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
SOURCE_WEIGHTS = (1, 2, 3)
URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)
REPORTED_SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(
        (Location(spark, str(data_dir)) / f"{name}.parquet").literal
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a hidden Markov model trained on 6 of 7 folds."""
    return score_texts(
        read_table(spark, data_dir, "documents"), in_fold("doc_id", 2, 7)
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every 20th embedding."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings.filter(col("vec_id") % 20 == 0), embeddings, k=20
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the URL rules, falling back to templates learned from them."""
    return filter_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's sampled word count in the training mix and its source's target."""
    documents = read_table(spark, data_dir, "documents")
    size = word_count("text").alias("size")
    row_id = monotonically_increasing_id().alias("row")
    doc_sizes = materialize(documents.select("doc_id", "source", size, row_id))
    sources = source_targets(doc_sizes, col("size"))
    sampled_sizes = (
        mixing.resample_by_source(doc_sizes, sources)
        .groupBy("row")
        .agg(F.sum("size").alias("taken"))
    )
    enriched = mixing.with_source_columns(
        doc_sizes, sources, source_size="source_size", target="target"
    )
    report = enriched.join(sampled_sizes, "row", "left").fillna(0, "taken")
    return report.select("doc_id", "size", "source_size", "target", "taken", "source")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the labels of 3 of 4 folds."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold("doc_id", 2, 4)
    predictions = identify_language(
        documents, train_language_model(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's main signals, if it is too short or repetitive, and if it is kept."""
    evaluated = apply_quality_rules(
        read_table(spark, data_dir, "documents"), report=REPORTED_SIGNALS
    )
    signals = {name: col(name) for name in REPORTED_SIGNALS}
    base_failed = TOO_SHORT.rejects(signals) | REPETITIVE.rejects(signals)
    return evaluated.select(
        "doc_id", *REPORTED_SIGNALS, base_failed.alias("base_failed"), "kept"
    )


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents and flag the one to keep in each cluster."""
    return find_duplicate_clusters(read_table(spark, data_dir, "documents"))


def document_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with checksums of its token ids and decoded bytes."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_token_checksums(documents, tokenizer_dir).drop("text", "token_ids")


def conversation_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every conversation from each speaker's perspective, with the spans to train on."""
    return render_speaker_examples(read_table(spark, data_dir, "conversations"))


def source_targets(documents: DataFrame, size: Column) -> DataFrame:
    """Compute per-source targets for a corpus-sized mix, with upsampling capped at 3x."""
    weighted = mixing.with_cyclic_weights(
        mixing.source_sizes(documents, size), SOURCE_WEIGHTS
    )
    return mixing.with_targets(weighted, share=1.0, max_rate=3.0)


def with_token_checksums(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Add `token_ids`, `n_tokens`, and SHA-256 hashes of the comma-joined ids and decoded bytes."""
    vocabulary = bpe.Vocabulary.load(RANK_FILE, tokenizer_dir)
    summary_columns = {
        "n_tokens": F.size("token_ids").cast("long"),
        "ids_sha256": sha2(concat_ws(",", col("token_ids").cast("array<string>")), 256),
        "decoded_sha256": sha2("decoded", 256),
    }
    round_trip = bpe.decode(bpe.encode(documents, vocabulary), vocabulary)
    return round_trip.withColumns(summary_columns).drop("decoded")
