"""Exact set similarity join using prefix filtering."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from listenlake.functions.common import decimal_literal
from listenlake.operators.joins import lookup
from listenlake.sources.scratch import materialize

_ROLES = ("smaller", "larger")
_TIE_BREAKS = 1024
_SETS_PER_BLOCK = 256


def similar_sets(
    memberships: DataFrame, min_overlap: int, min_jaccard: float, common_above: int = 32
) -> DataFrame:
    """Find all pairs of sets with at least `min_overlap` shared members and `min_jaccard` similarity.

    `memberships` has the non-null columns `set` and `member`. The result has `set_a` < `set_b`,
    `shared` and `jaccard`. There are no false negatives.

    A member of n sets would generate O(n^2) candidate pairs, so frequent members (those in more
    than `common_above` sets) go into a suffix that is excluded from candidate generation. A set
    that needs an overlap of k can exclude its k - 1 most frequent members, since any qualifying
    pair still matches on a rarer one. The smaller set of a pair needs a higher overlap, so it can
    exclude more. These are the prefix filters of Chaudhuri et al. (2006) and Xiao et al.,
    "Efficient Similarity Joins for Near Duplicate Detection" (2008). Suffix members are counted
    afterwards, only for candidates that could still qualify.
    """
    threshold = decimal_literal(min_jaccard)
    members = materialize(
        apply_prefix_filter(memberships, min_overlap, threshold, common_above)
    )
    overlap = col("shared")
    size_sum = col("smaller_size") + col("larger_size")

    def meets_thresholds(count: Column) -> Column:
        return (count >= min_overlap) & (count >= threshold * (size_sum - count))

    candidates = (
        generate_candidate_pairs(members)
        .filter(meets_thresholds(col("smaller_size")))
        .groupBy(
            *(f"{role}{suffix}" for role in _ROLES for suffix in ("", "_size", "_held"))
        )
        .agg(F.count("*").alias("shared"))
        .filter(meets_thresholds(overlap + greatest("smaller_held", "larger_held")))
    )
    return (
        _add_suffix_overlap(materialize(candidates), members)
        .filter(meets_thresholds(overlap))
        .select(
            least(*_ROLES), greatest(*_ROLES), overlap, overlap / (size_sum - overlap)
        )
        .toDF("set_a", "set_b", "shared", "jaccard")
    )


def apply_prefix_filter(
    memberships: DataFrame, min_overlap: int, threshold: Column, common_above: int
) -> DataFrame:
    """Deduplicate memberships and add the set's `size`, the member's `blocks` and suffix flags.

    For each role (the smaller or larger set of a pair), `held_by_<role>` flags whether the member
    is in the set's suffix, and `<role>_held` is the suffix length. `blocks` is the number of salt
    values for the member.
    """
    deduped = materialize(memberships.select("set", "member").distinct())
    degrees = deduped.groupBy("member").agg(F.count("*").alias("degree"))
    frequent = degrees.filter(col("degree") > common_above)
    frequent = frequent.withColumn("tie", pmod(F.hash("member"), lit(_TIE_BREAKS)))
    members = lookup(deduped, frequent, "member").fillna(0, ["degree", "tie"])

    set_window = Window.partitionBy("set")
    size = F.sum("count").over(set_window)
    running_count = F.sum("count").over(set_window.orderBy(desc("degree"), "tie"))
    below_bound = {
        "smaller": running_count * (1 + threshold) < 2 * threshold * size,
        "larger": running_count < threshold * size,
    }
    histogram = members.groupBy("set", "degree", "tie").count().withColumn("size", size)
    for role in _ROLES:
        in_suffix = (col("degree") > 0) & (
            (running_count < min_overlap) | below_bound[role]
        )
        suffix_len = F.sum(col("count") * col(f"held_by_{role}").cast("int")).over(
            set_window
        )
        histogram = histogram.withColumn(f"held_by_{role}", in_suffix).withColumn(
            f"{role}_held", suffix_len
        )
    num_blocks = floor(col("degree") / _SETS_PER_BLOCK) + 1
    flagged = lookup(members, histogram, ["set", "degree", "tie"]).withColumn(
        "blocks", num_blocks
    )
    return flagged.drop("degree", "tie", "count")


def generate_candidate_pairs(members: DataFrame) -> DataFrame:
    """Return one (`smaller`, `larger`) pair of sets per member shared by their prefixes.

    The join key is salted to limit skew: the sets of a frequent prefix member are split into
    blocks, each with its own join key.
    """

    def build_join_side(role: str, block: Column) -> DataFrame:
        prefix = members.filter(~col(f"held_by_{role}"))
        salted = prefix.select(
            "member", block.alias("block"), "set", "size", f"{role}_held"
        )
        return salted.withColumnsRenamed({"set": role, "size": f"{role}_size"})

    smaller = build_join_side("smaller", explode(sequence(lit(0), col("blocks") - 1)))
    larger = build_join_side("larger", pmod(xxhash64("set"), "blocks"))
    is_ordered = (
        "smaller_size < larger_size OR smaller_size = larger_size AND smaller < larger"
    )
    return smaller.join(larger, ["member", "block"]).filter(is_ordered)


def _add_suffix_overlap(candidates: DataFrame, members: DataFrame) -> DataFrame:
    """Add the shared members in either set's suffix to the `shared` count.

    Both suffixes hold their set's most frequent members, so the shared members in one suffix are a
    superset of those in the other. The larger of the two counts is therefore the missing overlap.
    """

    def count_suffix_overlap(role: str, other: str) -> DataFrame:
        suffix = members.filter(f"held_by_{role}").select(
            col("set").alias(role), "member"
        )
        others = members.select(col("set").alias(other), "member")
        return (
            candidates.join(suffix, role)
            .join(others, [other, "member"])
            .groupBy(*_ROLES)
            .count()
        )

    counts = count_suffix_overlap(*_ROLES).union(
        count_suffix_overlap(*reversed(_ROLES))
    )
    suffix_overlap = counts.groupBy(*_ROLES).agg(F.max("count").alias("missing"))
    joined = candidates.join(suffix_overlap, list(_ROLES), "left").fillna(
        {"missing": 0}
    )
    return joined.withColumn("shared", col("shared") + col("missing"))
