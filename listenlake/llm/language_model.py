"""Score texts with a hidden Markov language model over the full corpus vocabulary.

Each state emits a symbol, which in turn emits a word. The most frequent words have dedicated
symbols. Every other word shares a symbol with its suffix class, weighted by its add-one smoothed
count. This keeps the HMM parameters at a fixed size, while the vocabulary remains a DataFrame that
grows with the corpus: only the most frequent words are broadcast, and the rest are joined.

A text is tokenised into ASCII-lowercased words followed by one end token.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    size,
    when,
)

from listenlake.llm.columns import null_to_empty
from listenlake.llm.hidden_markov import (
    SYMBOL_DTYPE,
    Hmm,
    baum_welch,
    log10_likelihoods,
)
from listenlake.llm.workers import get_bytes_and_offsets, prepare_workers
from listenlake.operators.joins import lookup
from listenlake.sources.scratch import MaterializationScope, materialize

NUM_SUFFIX_CLASSES = 509
_BROADCAST_WORD_BYTES = 64
_MAX_PENDING_COUNTS = 1 << 20
_ENCODED_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, symbols binary, log_counts double, "
    "rare_words array<string>"
)


class _Lexicon(NamedTuple):
    """Frequent words in descending count order, smoothed counts per symbol, and corpus totals."""

    words: pa.Array
    log_counts: np.ndarray
    own_symbols: int
    symbol_sizes: np.ndarray
    tokens: int
    distinct: int


def score_texts(
    documents: DataFrame,
    held_out: Column,
    num_states: int = 8,
    iterations: int = 4,
    word_symbols: int = 4096,
    broadcast_words: int = 1 << 17,
) -> DataFrame:
    """Train on every `text` that is not `held_out`, then score all rows.

    Returns `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`,
    and two log10 probabilities: `base_score` under an add-one unigram model, and `score` under the
    hidden Markov model. `broadcast_words` limits the broadcast size and does not affect the scores.

    Null text is treated as empty and has only the end token. Every row is counted and scored, even
    if its id is null or duplicated. Rows where `held_out` is null are used for training. With no
    training text, all symbols are equally likely.
    """
    if not word_symbols <= min(
        broadcast_words, np.iinfo(SYMBOL_DTYPE).max - NUM_SUFFIX_CLASSES
    ):
        raise ValueError("word_symbols must fit both broadcast_words and 16 bits")
    prepare_workers(documents.sparkSession)
    texts = documents.select(
        col("doc_id").cast("long"),
        coalesce(held_out, lit(False)).alias("held_out"),
        null_to_empty("text").alias("text"),
    )
    with MaterializationScope() as scope:
        vocabulary = scope.keep(count_tokens(texts.filter("NOT held_out")))
        lexicon = _build_lexicon(vocabulary, word_symbols, broadcast_words)
        encoded = scope.keep(_encode(texts, lexicon))
        train_sequences = encoded.filter("NOT held_out").select("symbols")
        model = baum_welch(
            train_sequences, lexicon.symbol_sizes, num_states, iterations
        )
        return materialize(_score_encoded_texts(encoded, vocabulary, lexicon, model))


def count_tokens(texts: DataFrame) -> DataFrame:
    """Count `occurrences` per `word` and suffix class (`ending`). The end token is empty."""

    def merge_counts(counts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grouped = pa.Table.from_batches(counts).group_by("values", use_threads=False)
        for batch in grouped.aggregate([("counts", "sum")]).to_batches():
            columns = [
                batch["values"],
                _suffix_classes(batch["values"]),
                batch["counts_sum"],
            ]
            yield pa.record_batch(columns, ["word", "ending", "occurrences"])

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            counts = _tokenise(batch["text"]).flatten().value_counts()
            pending.append(pa.RecordBatch.from_struct_array(counts))
            if sum(map(len, pending)) > _MAX_PENDING_COUNTS:
                yield from merge_counts(pending)
                pending = []
        if pending:
            yield from merge_counts(pending)

    schema = "word string, ending long, occurrences long"
    partial_counts = texts.select("text").mapInArrow(count_partition, schema)
    return partial_counts.groupBy("word", "ending").agg(
        F.sum("occurrences").alias("occurrences")
    )


def _tokenise(texts: pa.Array) -> pa.ListArray:
    """Split texts into lowercase words, appending a space to produce the empty end token."""
    padded = pc.binary_join_element_wise(
        pc.ascii_lower(texts.cast(pa.string())), "", " "
    )
    return pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(padded))


def _suffix_classes(words: pa.Array) -> np.ndarray:
    """Hash the last two bytes of each word to a suffix class."""
    data, offsets = get_bytes_and_offsets(words)
    padded = np.pad(data, (2, 0))
    ends = offsets[1:]
    lengths = np.diff(offsets)
    last_byte = padded[ends + 1] * (lengths > 0)
    penultimate_byte = padded[ends] * (lengths > 1)
    return (penultimate_byte.astype(np.int64) * 256 + last_byte) % NUM_SUFFIX_CLASSES


def _build_lexicon(
    vocabulary: DataFrame, word_symbols: int, broadcast_words: int
) -> _Lexicon:
    """Build the lexicon, using a log-frequency histogram to prune candidates before sorting."""
    is_broadcastable = octet_length("word") <= _BROADCAST_WORD_BYTES
    bucket = when(is_broadcastable, floor(4 * log2("occurrences")) + 1).otherwise(0)
    histogram = vocabulary.groupBy("ending", bucket).agg(
        F.sum("occurrences"), count("*")
    )
    suffixes, buckets, token_counts, distinct_counts = (
        np.array(histogram.collect(), np.int64).reshape(-1, 4).T
    )
    cumulative_words = np.cumsum(np.bincount(buckets, distinct_counts)[::-1])
    min_bucket = max(int(np.count_nonzero(cumulative_words >= broadcast_words)) - 1, 1)
    candidates = vocabulary.filter(bucket >= min_bucket)
    top_words = (
        candidates.orderBy(desc("occurrences"), "word").limit(broadcast_words).toArrow()
    )
    smoothed_counts = top_words["occurrences"].to_numpy() + 1
    word_symbol_counts = smoothed_counts[:word_symbols]
    # Reserve one pseudocount per suffix class for out-of-vocabulary words.
    suffix_counts = np.ones(NUM_SUFFIX_CLASSES, np.int64)
    np.add.at(suffix_counts, suffixes, token_counts + distinct_counts)
    np.subtract.at(
        suffix_counts, top_words["ending"].to_numpy()[:word_symbols], word_symbol_counts
    )
    return _Lexicon(
        words=top_words["word"].combine_chunks(),
        log_counts=np.log10(smoothed_counts),
        own_symbols=len(word_symbol_counts),
        symbol_sizes=np.concatenate([suffix_counts, word_symbol_counts]),
        tokens=int(token_counts.sum()),
        distinct=int(distinct_counts.sum()),
    )


def _encode(texts: DataFrame, lexicon: _Lexicon) -> DataFrame:
    """Encode each text as symbols, summed log counts of frequent words, and a rare word list."""
    broadcast_lexicon = texts.sparkSession.sparkContext.broadcast(lexicon)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_lexicon = broadcast_lexicon.value
        log_counts = np.append(local_lexicon.log_counts, 0.0)
        for batch in batches:
            tokens = _tokenise(batch["text"])
            words = tokens.flatten()
            offsets = tokens.offsets.to_numpy()
            ranks = (
                pc.index_in(words, local_lexicon.words)
                .fill_null(len(local_lexicon.words))
                .to_numpy()
            )
            symbols = np.where(
                ranks < local_lexicon.own_symbols,
                NUM_SUFFIX_CLASSES + ranks,
                _suffix_classes(words),
            )
            sequences = np.split(symbols.astype(SYMBOL_DTYPE), offsets[1:-1])
            rare_indices = np.flatnonzero(ranks == len(local_lexicon.words))
            rare_offsets = rare_indices.searchsorted(offsets).astype(np.int32)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "held_out": batch["held_out"],
                    "n_tokens": np.diff(offsets).astype(np.int64),
                    "symbols": [sequence.tobytes() for sequence in sequences],
                    "log_counts": np.add.reduceat(log_counts[ranks], offsets[:-1]),
                    "rare_words": pa.ListArray.from_arrays(
                        rare_offsets, words.take(rare_indices)
                    ),
                }
            )

    encoded = texts.mapInArrow(encode_partition, _ENCODED_SCHEMA).sortWithinPartitions(
        "n_tokens"
    )
    return encoded.withColumn("row", monotonically_increasing_id())


def _score_encoded_texts(
    encoded: DataFrame, vocabulary: DataFrame, lexicon: _Lexicon, model: Hmm
) -> DataFrame:
    """Score encoded texts under the unigram model and the HMM.

    A word's count is the same in every state, so it is factored out of the forward recursion.
    """
    scaled_model = model._replace(
        emission=model.emission / lexicon.symbol_sizes[:, None]
    )

    @arrow_udf("double")
    def score_sequences(sequences: pa.Array) -> pa.Array:
        return pa.array(log10_likelihoods(scaled_model, sequences))

    rare_words = encoded.select("row", explode("rare_words").alias("word"))
    rare_word_stats = (
        lookup(rare_words, vocabulary.drop("ending"), "word", "inner")
        .groupBy("row")
        .agg(
            count("*").alias("rare_known"),
            F.sum(log10(col("occurrences") + 1)).alias("rare_log_counts"),
        )
    )
    frequent_count = col("n_tokens") - size("rare_words")
    scored = encoded.withColumns(
        {"paths": score_sequences("symbols"), "known": frequent_count}
    )
    log_counts = col("log_counts") + coalesce("rare_log_counts", lit(0.0))
    log_total = float(np.log10(lexicon.tokens + lexicon.distinct + 1))
    return scored.join(rare_word_stats, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (col("known") + coalesce("rare_known", lit(0))).alias("n_known"),
        lit(lexicon.tokens).cast("long").alias("train_tokens"),
        (log_counts - col("n_tokens") * log_total).alias("base_score"),
        (log_counts + col("paths")).alias("score"),
    )
