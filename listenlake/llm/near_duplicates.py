"""Cluster exact and near duplicates using Order MinHash, verified by banded alignment.

1. Sketch each text once and collapse exact duplicates to a single document.
2. Bucket texts by sketch. Verify each text only against its bucket's representative (`hub`), the
   most central text, which connects a cluster of any size in linear time.
3. Pool the buckets that still span several clusters by their representative's cluster, and resolve
   them exactly. Prune texts with too many unique shingles to match any other, which empties pools
   caused by shared boilerplate. Compare the rest in tiles of bounded size, aligning only
   cross-cluster pairs and returning only spanning edges.

This preserves connectivity within each bucket without ever materializing all of its pairs.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    sha2,
    shiftrightunsigned,
    size,
    struct,
    to_json,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from listenlake.llm.columns import null_to_empty
from listenlake.llm.order_minhash import (
    FLOAT_TOLERANCE,
    SimilarityConfig,
    hash_words,
    lower_words,
    pairwise_intersection_sizes,
)
from listenlake.llm.workers import prepare_workers
from listenlake.operators.graph import connected_components
from listenlake.operators.joins import lookup
from listenlake.sources.scratch import MaterializationScope, materialize

BROADCAST_IDS = 4_000_000
_WORDS_PER_PLACE = 1000


def find_duplicate_clusters(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_texts: int = 512,
) -> DataFrame:
    """Return each `doc_id` with its `class_id`, the smallest id in its transitive duplicate cluster.

    `kept` flags the document with that id. Each task compares at most two blocks of about
    `block_texts` texts, or fewer if the texts are long. The block size does not affect the result.

    Case and whitespace are ignored, so null, empty and blank texts form one cluster. A text shorter
    than a shingle matches only its exact duplicates. Rows with a null id are dropped. Each id is
    assumed to identify one text: rows that share an id are all returned, in the same cluster.
    """
    prepare_workers(documents.sparkSession)
    valid_docs = documents.filter(col("doc_id").isNotNull())
    texts = valid_docs.select(
        col("doc_id").cast("long"), null_to_empty("text").alias("text")
    )
    with MaterializationScope() as scope:
        sketches = scope.keep(_compute_sketches(texts, similarity))
        exact_duplicates = scope.keep(_find_exact_duplicates(sketches))
        members = scope.keep(
            _find_candidate_buckets(
                _filter_by_ids(sketches, exact_duplicates, "left_anti"), scope
            )
        )
        candidates = scope.keep(
            members.groupBy("doc_id").agg(F.sum("size").alias("centrality"))
        )
        texts = scope.keep(_filter_by_ids(texts, candidates, "left_semi"))

        candidate_pairs = scope.keep(_with_bucket_representatives(members, candidates))
        first_pass = connected_components(
            _match_to_representatives(candidate_pairs, texts, similarity)
        )
        unresolved = scope.keep(
            _find_unresolved_candidates(candidate_pairs, first_pass)
        )
        remaining = scope.keep(
            _prune_dissimilar_candidates(unresolved, texts, similarity, block_texts)
        )
        second_pass = connected_components(
            _match_within_tiles(remaining, texts, similarity, block_texts)
        )

        clusters = sketches.select("doc_id", col("doc_id").alias("class_id"))
        for id_mapping in (exact_duplicates, first_pass, second_pass):
            clusters = _remap_ids(clusters, "class_id", id_mapping)
        return materialize(
            clusters.withColumn("kept", col("doc_id") == col("class_id"))
        )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each duplicate cluster, preserving all columns.

    Rows with a null id are compared under a surrogate id, a hash of their text that sorts after all
    ids below 2 ** 62. Among rows with the same id and text, the one whose JSON sorts first is kept.
    Different texts that share an id are kept or dropped together.
    """
    surrogate_id = shiftrightunsigned(xxhash64("text"), 2) + (1 << 62)
    key = coalesce(col("doc_id").cast("long"), surrogate_id).alias("doc_id")
    keyed = documents.select(key, struct("*").alias("document"))
    clusters = find_duplicate_clusters(documents.select(key, "text"), similarity)
    duplicate_ids = materialize(
        clusters.groupBy("doc_id", "kept").count().filter("NOT kept OR count > 1")
    )
    unique_docs = _filter_by_ids(keyed, duplicate_ids, "left_anti")
    deduplicated = (
        _filter_by_ids(keyed, duplicate_ids.filter("kept"), "left_semi")
        .groupBy("doc_id", sha2(null_to_empty("document.text"), 256))
        .agg(min_by("document", to_json("document")).alias("document"))
    )
    return unique_docs.select("document.*").union(deduplicated.select("document.*"))


def _filter_by_ids(rows: DataFrame, materialized_ids: DataFrame, how: str) -> DataFrame:
    """Filter rows by materialized ids, broadcasting small id sets to avoid shuffling wide rows."""
    ids = materialized_ids.select(col("doc_id").alias("listed"))
    ids = broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
    return rows.join(ids, rows["doc_id"] == ids["listed"], how)


def _remap_ids(rows: DataFrame, column: str, id_mapping: DataFrame) -> DataFrame:
    """Replace the ids in `column` using an (old, new) mapping, leaving unmapped ids unchanged."""
    joined = lookup(rows, id_mapping.toDF(column, "merged_into"), column)
    return joined.withColumn(column, coalesce("merged_into", column)).drop(
        "merged_into"
    )


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, length_weights, buckets = [], [], []
            for words in map(lower_words, batch["text"].to_pylist()):
                digests.append(xxh3_128_digest(b" ".join(words)))
                length_weights.append(1 + len(words) // _WORDS_PER_PLACE)
                buckets.append(similarity.sketch(hash_words(words)))
            columns = [batch["doc_id"], digests, length_weights, buckets]
            yield pa.record_batch(columns, ["doc_id", "digest", "places", "buckets"])

    schema = "doc_id long, digest binary, places long, buckets array<long>"
    return texts.mapInArrow(sketch_partition, schema)


def _find_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Map each exact duplicate's `doc_id` to `original`, the smallest id with the same words."""
    id_bounds = F.min("doc_id").alias("original"), F.max("doc_id").alias("last")
    duplicate_digests = (
        sketches.groupBy("digest").agg(*id_bounds).filter("original < last")
    )
    joined = lookup(
        sketches.select("doc_id", "digest"), duplicate_digests, "digest", "inner"
    )
    duplicates = joined.filter("doc_id > original")
    return duplicates.groupBy("doc_id").agg(F.min("original").alias("original"))


def _find_candidate_buckets(
    sketches: DataFrame, scope: MaterializationScope
) -> DataFrame:
    """Return the members of buckets with more than one entry, along with the bucket's `size`."""
    entries = sketches.select("doc_id", "places", explode("buckets").alias("bucket"))
    sizes = scope.keep(
        entries.groupBy("bucket").agg(count("*").alias("size")).filter("size > 1")
    )
    return lookup(entries, sizes, "bucket", "inner")


def _with_bucket_representatives(
    members: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Pair each bucket's `hub`, the text with the most sketch collisions, with its other members."""
    rank = struct("centrality", -col("doc_id").cast("decimal(20)"))
    with_centrality = members.join(candidates, "doc_id")
    representatives = with_centrality.groupBy("bucket").agg(
        max_by("doc_id", rank).alias("hub")
    )
    return lookup(members, representatives, "bucket", "inner").filter("doc_id != hub")


def _match_to_representatives(
    candidate_pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_match = map(
                similarity.holds,
                _tokenise_and_hash(batch["text"]),
                _tokenise_and_hash(batch["hub_text"]),
            )
            yield batch.select(["doc_id", "hub"]).filter(pa.array(is_match, pa.bool_()))

    pairs = candidate_pairs.select("doc_id", "hub").distinct().join(texts, "doc_id")
    with_texts = lookup(pairs, texts.toDF("hub", "hub_text"), "hub", "inner")
    return with_texts.mapInArrow(verify_partition, "doc_id long, hub long")


def _find_unresolved_candidates(
    candidate_pairs: DataFrame, id_mapping: DataFrame
) -> DataFrame:
    """Return non-representative members and their `class_id` for buckets where they span clusters.

    Buckets whose representatives share a cluster overlap heavily, so they merge into one `pool`.
    """
    clustered = _remap_ids(
        candidate_pairs.withColumn("class_id", col("doc_id")), "class_id", id_mapping
    )
    buckets = clustered.groupBy("bucket").agg(
        (F.min("class_id") < F.max("class_id")).alias("open")
    )
    rows = _remap_ids(
        lookup(clustered, buckets.filter("open"), "bucket", "left_semi"),
        "hub",
        id_mapping,
    )
    return rows.select(
        col("hub").alias("pool"), "doc_id", "places", "class_id"
    ).distinct()


def _prune_dissimilar_candidates(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig, block_texts: int
) -> DataFrame:
    """Drop texts from oversized pools if they have too many unique shingles to match any other."""

    @arrow_udf("array<long>")
    def compute_shingle_sets(batch: pa.Array) -> pa.Array:
        sets = [
            similarity.shingle_set(words).view(np.int64)
            for words in _tokenise_and_hash(batch)
        ]
        return pa.array(sets, pa.list_(pa.int64()))

    pool_sizes = members.groupBy("pool").count()
    large_pools = pool_sizes.filter(col("count") > block_texts)
    large_pool_members, other_members = (
        lookup(members, large_pools, "pool", how) for how in ("left_semi", "left_anti")
    )
    large_pool_texts = texts.join(large_pool_members, "doc_id", "left_semi")
    dissimilar_docs = (
        large_pool_texts.select(
            "doc_id", compute_shingle_sets("text").alias("shingles")
        )
        .withColumn("total", size("shingles"))
        .select("doc_id", "total", explode_outer("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(
            count("*").alias("texts"),
            F.min("doc_id").alias("doc_id"),
            F.min("total").alias("total"),
        )
        .filter("texts = 1")
        .groupBy("doc_id", "total")
        .count()
        .filter(
            col("count") > (1 - similarity.min_jaccard) * col("total") + FLOAT_TOLERANCE
        )
    )
    return other_members.unionByName(
        large_pool_members.join(dissimilar_docs, "doc_id", "left_anti")
    )


def _replicate_to_tiles(members: DataFrame, block_texts: int) -> DataFrame:
    """Replicate members to tiles (`pool`, `low`, `high`) covering each pool's cross-cluster pairs.

    Blocks outside the representative's cluster are numbered first. Pairs of blocks inside that
    cluster need no comparison and get no tile. A pool that fits in one block is a single tile.
    """
    in_cluster = col("class_id") == col("pool")

    def count_blocks(condition: Column) -> Column:
        return ceil(F.sum(when(condition, col("places")).otherwise(0)) / block_texts)

    block_counts = members.groupBy("pool").agg(
        count_blocks(~in_cluster).alias("outer"),
        count_blocks(in_cluster).alias("inner"),
        (F.sum("places") > block_texts).alias("split"),
    )
    is_inner = in_cluster & col("split")
    num_outer = col("outer")
    id_hash = xxhash64("doc_id")
    block = when(is_inner, num_outer + pmod(id_hash, "inner")).otherwise(
        pmod(id_hash, num_outer)
    )
    num_partners = when(is_inner | ~col("split"), num_outer).otherwise(
        num_outer + col("inner")
    )
    return (
        lookup(members, block_counts.filter(num_outer > 0), "pool", "inner")
        .withColumn("partner", explode(sequence(lit(0), num_partners - 1)))
        .withColumns(
            {"low": least(block, "partner"), "high": greatest(block, "partner")}
        )
        .select("pool", "low", "high", "doc_id", "class_id")
    )


def _match_within_tiles(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig, block_texts: int
) -> DataFrame:
    def match_tile(tile: pa.Table) -> pa.Table:
        words = list(_tokenise_and_hash(tile["text"]))
        cluster_ids = tile["class_id"].to_numpy().copy()
        shingle_sets = [similarity.shingle_set(doc_words) for doc_words in words]
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        intersections = pairwise_intersection_sizes(shingle_sets)
        meets_jaccard = np.triu(
            similarity.share_enough(intersections, sizes[:, None] + sizes), 1
        )
        edges = []
        for i in np.flatnonzero(meets_jaccard.any(axis=1)):
            for j in np.flatnonzero(meets_jaccard[i] & (cluster_ids != cluster_ids[i])):
                if cluster_ids[j] != cluster_ids[i] and similarity.aligned(
                    words[i], words[j]
                ):
                    edges.append((cluster_ids[i], cluster_ids[j]))
                    cluster_ids[cluster_ids == cluster_ids[j]] = cluster_ids[i]
        return pa.table(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["one", "other"]
        )

    tiles = (
        _replicate_to_tiles(members, block_texts)
        .join(texts, "doc_id")
        .groupBy("pool", "low", "high")
    )
    return tiles.applyInArrow(match_tile, "one long, other long")


def _tokenise_and_hash(texts: pa.Array | pa.ChunkedArray) -> Iterator[np.ndarray]:
    return (hash_words(lower_words(text)) for text in texts.to_pylist())
