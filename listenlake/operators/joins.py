"""Dimension lookups, semi- and anti-joins against stored rows, and as-of joins."""

from collections.abc import Iterable, Sequence
from datetime import timedelta
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    desc,
    expr,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from listenlake.functions.times import time_bucket

# Maximum number of keys to broadcast: about 100 MB for short keys.
BROADCAST_KEYS = 1_000_000
# Three bits per key and four keys per 64-bit word give a false positive rate of about 1%.
_BITS_PER_KEY, _KEYS_PER_WORD = 3, 4


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def lookup(
    rows: DataFrame,
    dimension: DataFrame,
    keys: str | Sequence[str],
    how: str = "left",
    condition: str = "true",
) -> DataFrame:
    """Join rows with potentially skewed keys to a dimension of any size.

    No broadcast hint is used: Spark broadcasts the dimension if it is under the size threshold.
    Otherwise, adaptive query execution (AQE) splits skewed partitions across tasks. AQE silently
    skips this if the join shares its partitioning with an upstream or downstream operator, such as
    the aggregation that deduplicated the dimension. To prevent that, the join key is
    `greatest(key, key)`, which equals the key but is a different expression to the optimizer.
    """
    keys = [keys] if isinstance(keys, str) else keys
    aliases = {key: f"_dimension_key_{i}" for i, key in enumerate(keys)}
    predicates = (
        f"greatest(`{key}`, `{key}`) = greatest({alias}, {alias})"
        for key, alias in aliases.items()
    )
    join_expr = expr(" AND ".join([*predicates, f"({condition})"]))
    return rows.join(dimension.withColumnsRenamed(aliases), join_expr, how).drop(
        *aliases.values()
    )


def lookup_as_of(rows: DataFrame, history: DataFrame, key: str, time: str) -> DataFrame:
    """Look up the SCD Type 2 version valid at each row's time, with nulls if there is none."""
    is_valid = f"valid_from <= {time} AND (valid_to IS NULL OR {time} < valid_to)"
    return lookup(rows, history, key, condition=is_valid).drop("valid_to")


def fits_broadcast(keys: DataFrame) -> bool:
    """Return whether a materialized set of keys is small enough to broadcast."""
    return keys.count() <= BROADCAST_KEYS


def sieve(rows: DataFrame, keys: DataFrame, num_keys: int) -> DataFrame:
    """Filter rows with a Bloom filter of `keys`, keeping all matches and some false positives.

    This prefilters a large table ahead of an exact join, without shuffling it. The broadcast filter
    is sized for about `num_keys` keys and capped at `BROADCAST_KEYS` words, so more keys only raise
    the false positive rate. Matching is null-safe, and the key columns must have the same types on
    both sides.
    """
    num_words = min(num_keys // _KEYS_PER_WORD + 1, BROADCAST_KEYS)
    key_hash = xxhash64(*keys.columns)
    word_index = pmod(shiftright(key_hash, 6 * _BITS_PER_KEY), lit(num_words))
    offsets = (
        shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_KEY)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("bigint"), offset) for offset in offsets
    )
    mask = reduce(lambda left, right: left.bitwiseOR(right), bits)
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        mask.bitwiseAND(col("_bits")) == mask
    )
    return rows.join(broadcast(bloom_filter), might_contain, "left_semi")


def not_stored_yet(
    rows: DataFrame, stored: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in `stored`, which may be a much larger table.

    A plain anti-join would shuffle every stored key. Semi-joining the table to the batch's keys
    first lets Spark broadcast a small batch and only scan the table.
    """
    keys = list(keys)
    existing_keys = stored.select(*keys).join(rows.select(*keys), keys, "left_semi")
    return rows.join(existing_keys, keys, "left_anti")


def with_nearest(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    value: Column,
    name: str,
    direction: Literal["backward", "forward"],
    slot_width: timedelta = timedelta(minutes=30),
) -> DataFrame:
    """Add the nearest non-null `value` with the same keys as column `name` (an as-of self-join).

    `value` must be null on rows that should not be matched, and otherwise the row's time or a
    struct that starts with it. Rows with equal times match in both directions. Each key's rows are
    sorted per time slot, and one value per slot is carried over to the other slots. `rows` is read
    twice.
    """
    nearest, order = (F.max, asc) if direction == "backward" else (F.min, desc)
    slotted = rows.withColumns(
        {"_slot": time_bucket(col(time), slot_width), "_mark": value}
    )
    slot_keys = [*keys, "_slot"]
    carry_window = (
        Window.partitionBy(*keys)
        .orderBy(order("_slot"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carried_values = (
        slotted.groupBy(*slot_keys)
        .agg(nearest("_mark").alias("_mark"))
        .select(*slot_keys, nearest("_mark").over(carry_window).alias("_handed_on"))
        .filter(col("_handed_on").isNotNull())
    )
    slot_window = Window.partitionBy(*slot_keys).orderBy(order(time))
    return (
        slotted.withColumn(name, nearest("_mark").over(slot_window))
        .join(carried_values, slot_keys, "left")
        .select(*rows.columns, coalesce(name, "_handed_on").alias(name))
    )
