"""Top-k recommendations of unplayed episodes for each listener.

A listener's next play is modelled as a draw from a candidate pool (the `shelf` column): one of
their shows, weighted by how many of its episodes they played, or occasionally the whole catalogue.
Within a pool, an episode's probability is proportional to its recent popularity. An episode's score
is the sum of its show term and its catalogue term.

Both terms increase with popularity, so the best episodes all rank near the top of one of the
listener's pools. Scoring only those candidates gives the same results as scoring every episode, at
a cost that scales with the number of plays rather than with listeners times episodes.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    concat,
    count,
    datediff,
    desc,
    explode,
    floor,
    lit,
    log2,
    sequence,
    when,
)

from listenlake.functions.times import timestamp_ntz_literal
from listenlake.models.dimensions import with_podcast
from listenlake.operators.joins import lookup, union_by_name
from listenlake.operators.ranking import top_per_group, with_running_total
from listenlake.sources.scratch import materialize

CATALOGUE = "catalogue"
# The catalogue has the same weight as a show from which the listener played this many episodes.
CATALOGUE_AFFINITY = 3
POPULARITY_HALF_LIFE_DAYS = 14
PAGE_SIZE = 16


def recommend_episodes(
    events: DataFrame, episodes: DataFrame, cutoff: date, k: int = 10
) -> DataFrame:
    """Return each listener's top `k` unplayed episodes, based on plays before `cutoff`."""
    is_prior_play = (col("event_type") == "play") & (
        col("event_ts") < timestamp_ntz_literal(cutoff)
    )
    age_days = datediff(lit(cutoff), F.min("event_ts").cast("date")).alias("age")
    first_plays = (
        events.filter(is_prior_play).groupBy("user_id", "episode_id").agg(age_days)
    )
    plays = materialize(with_podcast(first_plays, episodes))
    pool_keys = array(lit(CATALOGUE), concat(lit("show "), "podcast_id"))
    pool_plays = plays.withColumn("shelf", explode(pool_keys)).dropna(subset="shelf")

    # An episode from one of the listener's shows is scored too low if it is retrieved only from the
    # catalogue pool, but in that case its show already has `k` better candidates.
    score = CATALOGUE_AFFINITY * col("catalogue_share") + col("affinity") * col("share")
    candidates = (
        lookup(
            _select_candidate_pages(pool_plays, k),
            _rank_candidate_pools(pool_plays),
            ["shelf", "page"],
            "inner",
        )
        .filter(col("position") < col("depth"))
        .select("user_id", "episode_id", score.alias("score"))
    )
    unplayed = (
        union_by_name(
            [
                candidates,
                plays.select("user_id", "episode_id", lit(True).alias("heard")),
            ]
        )
        .groupBy("user_id", "episode_id")
        .agg(F.max("score").alias("score"), count("heard").alias("heard"))
        .filter("heard = 0")
    )
    top_k = top_per_group(unplayed, ["user_id"], [desc("score"), "episode_id"], k)
    return top_k.select("user_id", "rank", "episode_id", "score")


def _rank_candidate_pools(pool_plays: DataFrame) -> DataFrame:
    """Rank each pool's episodes, with 0-based `position`, `page`, `share` and `catalogue_share`."""
    # Integer sums do not depend on aggregation order, which keeps ties stable between runs.
    play_weight = (
        ceil(1e6 * F.pow(lit(0.5), col("age") / POPULARITY_HALF_LIFE_DAYS)) + 1
    )
    weights = materialize(
        pool_plays.groupBy("shelf", "episode_id").agg(
            F.sum(play_weight).alias("weight")
        )
    )
    pool_totals = weights.groupBy("shelf").agg(F.sum("weight").alias("shelf_weight"))
    catalogue_weight = (
        pool_totals.filter(col("shelf") == CATALOGUE)
        .agg(F.sum("shelf_weight"))
        .first()[0]
    )
    weight_bucket = floor(-16 * log2("weight"))
    order_by = [desc("weight"), "episode_id"]
    ranked = with_running_total(weights, ["shelf"], weight_bucket, order_by, lit(1))
    position = col("running_total") - 1
    return lookup(ranked, pool_totals, "shelf").select(
        "shelf",
        "episode_id",
        position.alias("position"),
        floor(position / PAGE_SIZE).alias("page"),
        (col("weight") / col("shelf_weight")).alias("share"),
        (col("weight") / (catalogue_weight or 1)).alias("catalogue_share"),
    )


def _select_candidate_pages(pool_plays: DataFrame, k: int) -> DataFrame:
    """Select enough pages from each of a listener's pools to cover `k` unplayed episodes."""
    played_count = col("count")
    affinity = when(col("shelf") == CATALOGUE, 0).otherwise(played_count)
    pages = sequence(lit(0), floor((col("depth") - 1) / PAGE_SIZE))
    return (
        pool_plays.groupBy("user_id", "shelf")
        .count()
        .withColumns({"affinity": affinity, "depth": played_count + k})
        .withColumn("page", explode(pages))
    )
