"""Episode-to-episode transitions, with PageRank and clustering on the transition graph."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lag,
    last,
    struct,
    when,
)

from listenlake.models.sessions import SESSION_GAP
from listenlake.operators.graph import connected_components, page_rank
from listenlake.operators.joins import lookup
from listenlake.operators.sessionize import (
    assign_session_numbers,
    aggregate_slot_spans,
    with_slot,
)
from listenlake.sources.scratch import materialize


def play_timeline(events: DataFrame) -> DataFrame:
    """Materialize each event's user, timestamp and episode (null for non-play events) for reuse.

    Non-play events are retained because they extend sessions.
    """
    played_episode_id = when(col("event_type") == "play", col("episode_id")).alias(
        "episode_id"
    )
    return materialize(events.select("user_id", "event_ts", played_episode_id))


def episode_transitions(timeline: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Count in-session episode transitions, with each pair's `share` of its source episode's total.

    Plays are ordered by timestamp, then episode id. Self-transitions are excluded.
    """
    counts = materialize(_count_transitions(timeline, gap))
    outgoing_totals = counts.groupBy("from_episode_id").agg(
        F.sum("transitions").alias("leaving")
    )
    return lookup(counts, outgoing_totals, "from_episode_id").select(
        *counts.columns, (col("transitions") / col("leaving")).alias("share")
    )


def episode_flow_rank(transitions: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each episode's PageRank and incoming transition count from `episode_transitions`."""
    edges = transitions.withColumnsRenamed(
        {"from_episode_id": "source", "to_episode_id": "target"}
    )
    scores = page_rank(edges, damping).withColumnRenamed("node", "episode_id")
    incoming_totals = transitions.groupBy(col("to_episode_id").alias("episode_id")).agg(
        F.sum("transitions").alias("incoming_transitions")
    )
    return scores.join(incoming_totals, "episode_id", "left").fillna(
        {"incoming_transitions": 0}
    )


def episode_clusters(
    timeline: DataFrame, min_listeners: int = 3, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Cluster played episodes into series and playlists using connected components.

    Two episodes share an edge if at least `min_listeners` transitioned between them in the same
    direction. The cluster id is the smallest episode id in the cluster.
    """
    edges = _count_transitions(timeline, gap).filter(col("listeners") >= min_listeners)
    non_root_nodes = connected_components(
        edges.select("from_episode_id", "to_episode_id")
    ).toDF("episode_id", "cluster_id")
    cluster_sizes = non_root_nodes.groupBy("cluster_id").agg(
        (count("*") + 1).alias("cluster_size")
    )
    played_episodes = timeline.select("episode_id").dropna().distinct()
    labelled = played_episodes.join(non_root_nodes, "episode_id", "left").withColumn(
        "cluster_id", coalesce("cluster_id", "episode_id")
    )
    with_sizes = lookup(labelled, cluster_sizes, "cluster_id").fillna(
        {"cluster_size": 1}
    )
    return with_sizes.select("episode_id", "cluster_id", "cluster_size")


def _count_transitions(timeline: DataFrame, gap: timedelta) -> DataFrame:
    """Count transitions and distinct listeners for each ordered pair of episodes.

    A shared account's session can be unbounded, so plays are sorted only within time slots.
    Cross-slot transitions are derived from each slot's first and last play.
    """
    slotted = with_slot(timeline, gap)
    slot_window = Window.partitionBy("user_id", "slot").orderBy(
        "event_ts", "episode_id"
    )
    plays = slotted.dropna().distinct()
    within_slot_pairs = plays.select(
        "user_id", lag("episode_id").over(slot_window), "episode_id"
    )

    play = when(col("episode_id").isNotNull(), struct("event_ts", "episode_id"))
    spans = aggregate_slot_spans(
        slotted, F.min(play).alias("first"), F.max(play).alias("last")
    )
    preceding_slots_window = (
        Window.partitionBy("user_id", "session_number")
        .orderBy("session_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_episode_id = last("last.episode_id", ignorenulls=True).over(
        preceding_slots_window
    )
    cross_slot_pairs = assign_session_numbers(spans, gap).select(
        "user_id", previous_episode_id, "first.episode_id"
    )

    return (
        within_slot_pairs.union(cross_slot_pairs)
        .toDF("user_id", "from_episode_id", "to_episode_id")
        .filter(col("from_episode_id") != col("to_episode_id"))
        .groupBy("from_episode_id", "to_episode_id")
        .agg(
            count("*").alias("transitions"),
            count_distinct("user_id").alias("listeners"),
        )
    )
