"""Mix sources to target weights by upsampling and downsampling their documents.

Rates are computed on the sources table only. Documents are never partitioned by source, so a
dominant source causes no skew. All steps use native DataFrame functions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    get,
    least,
    lit,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    try_divide,
    when,
    xxhash64,
)

from listenlake.llm.columns import unique_column_name
from listenlake.operators.joins import lookup
from listenlake.operators.ranking import with_running_total
from listenlake.sources.scratch import materialize


def source_sizes(documents: DataFrame, size: Column) -> DataFrame:
    """Sum `size` per `source` as `source_size`. Null sources form a group; null sizes count as 0."""
    return documents.groupBy("source").agg(
        F.sum(coalesce(size, lit(0))).alias("source_size")
    )


def with_cyclic_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each source a `weight` round-robin, in code point order with nulls last."""
    order = col("source").asc_nulls_last()
    partitioned = sources.repartitionByRange(order).withColumn(
        "run", spark_partition_id()
    )
    ranked = with_running_total(
        materialize(partitioned), [], col("run"), [order], lit(1)
    )
    index = ((col("running_total") - 1) % len(weights)).cast("int")
    weight = get(lit([float(weight) for weight in weights]), index)
    return ranked.select("source", "source_size", weight.alias("weight"))


def with_targets(
    sources: DataFrame, share: float = 1.0, max_rate: float = 3.0
) -> DataFrame:
    """Add each source's `target` size and sampling `rate`, based on `source_size` and `weight`.

    A budget of `share` times the total size is allocated by weight. Each target is capped at
    `max_rate` times its source's size, and the excess is redistributed by weight until no target
    exceeds its cap. Empty sources and sources with a null weight get a target and rate of 0.
    """
    sources = materialize(sources)
    weight = coalesce("weight", lit(0.0))
    cap = col("source_size") * float(max_rate)
    size_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = cap <= weight * size_per_weight
        num_capped, remaining_budget, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(
                col("source_size") * float(share) - when(is_capped, cap).otherwise(0)
            ),
            F.sum(when(~is_capped, weight)),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            break
        size_per_weight = remaining_budget / uncapped_weight
        prev_num_capped = num_capped
    target = least(cap, weight * size_per_weight)
    rate = coalesce(try_divide(target, col("source_size")), lit(0.0))
    return sources.withColumns({"target": target, "rate": rate})


def with_source_columns(
    documents: DataFrame, sources: DataFrame, **values: str
) -> DataFrame:
    """Join source columns onto documents, given as `new_name="column"`; null if unmatched."""
    key_col = unique_column_name(documents, "source_key")
    # Wrap the key in an array for a null-safe join: arrays containing null compare equal.
    join_key = array("source").alias(key_col)
    lookup_df = sources.select(
        join_key, *(col(old).alias(new) for new, old in values.items())
    )
    return lookup(
        documents.drop(*values).select("*", join_key), lookup_df, key_col
    ).drop(key_col)


def resample_by_source(
    documents: DataFrame, sources: DataFrame, seed: int = 0
) -> DataFrame:
    """Emit each document floor(rate) times, plus once more with probability rate - floor(rate).

    `sources` provides the `rate` of each `source`; documents from unlisted sources are dropped.
    Copies are numbered from 0 in `copy`. Sampling uses a hash of `doc_id` and the seed, so it is
    deterministic across reruns and task retries. Rows with duplicate or null ids are each emitted,
    but share the same random value.
    """
    rate_col = unique_column_name(documents, "rate")
    copy_col = unique_column_name(documents, "copy_number")
    uniform = shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 11) / float(1 << 53)
    num_copies = floor(rate_col).cast("int") + (
        uniform < col(rate_col) - floor(rate_col)
    ).cast("int")
    copy_indices = when(num_copies > 0, sequence(lit(0), num_copies - 1))
    with_rates = with_source_columns(documents, sources, **{rate_col: "rate"})
    resampled = with_rates.withColumn(copy_col, explode(copy_indices))
    return resampled.withColumn("copy", col(copy_col)).drop(rate_col, copy_col)
