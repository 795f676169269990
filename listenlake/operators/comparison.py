"""Group-level change detection for large tables, without shuffling their rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, xxhash64

_DIGEST_FIELDS = ("high", "low")


def row_digest(columns: Sequence[str]) -> Column:
    """Return a null-aware 128-bit `digest` of the columns, as a struct of two 64-bit hashes."""
    values = [col(f"`{name}`") for name in columns]
    hash_inputs = [part for value in values for part in (value.isNull(), value)]
    hashes = (
        xxhash64(lit(field), *hash_inputs).alias(field) for field in _DIGEST_FIELDS
    )
    return struct(*hashes).alias("digest")


def compute_group_fingerprints(
    digests: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute each group's row count (`rows`) and order-independent `fingerprint`.

    Row digests are summed, so every duplicate row contributes to the fingerprint.
    """
    sums = (
        F.sum(col("digest")[field].cast("decimal(19)")).alias(field)
        for field in _DIGEST_FIELDS
    )
    num_rows = count("*").alias("rows")
    return digests.groupBy(*group_cols).agg(
        num_rows, struct(num_rows, *sums).alias("fingerprint")
    )
