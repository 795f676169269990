"""Approximate nearest neighbour search by inner product over a sharded multiprobe LSH index.

Rows are sharded by id rather than by bucket, so hot buckets and heavily duplicated vectors are
spread across all shards. Each query block is replicated to every shard, where a task probes the
hash tables, reranks the candidates exactly and emits only the top k per query. Candidate pairs are
never shuffled.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from listenlake.llm.multiprobe import LshConfig, ShardIndex
from listenlake.llm.workers import prepare_workers
from listenlake.operators.ranking import top_per_group

_TASKS_PER_CORE = 16
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 20,
    config: LshConfig = LshConfig(),
    shard_values: int = 1 << 21,
) -> DataFrame:
    """Return each query's approximate top `k` as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and `embedding`. The score is the exact inner product in double
    precision, with ties broken by the smaller id. A query never matches its own id, and gets all
    candidates if there are fewer than `k`. Each task holds about `shard_values` embedding values
    from the index and at most as many from the queries. Raising it means less shuffling and fewer,
    longer tasks.

    Rows with a null id are ignored, as are vectors that are null, empty, all zero or contain a null
    or non-finite component. Vectors of different dimensions are never compared. Rows that share an
    id are treated as one item, with its highest score.
    """
    spark = vectors.sparkSession
    prepare_workers(spark)
    queries = _filter_valid_vectors(queries)
    vectors = _filter_valid_vectors(vectors)
    num_cores = spark.sparkContext.defaultParallelism
    num_shards = _estimate_num_partitions(vectors, shard_values)
    num_blocks = max(
        _estimate_num_partitions(queries, shard_values), num_cores // num_shards
    )
    num_tasks = min(num_shards * num_blocks, _TASKS_PER_CORE * num_cores)

    def search_tile(query_block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(query_block, shard, k, config)

    def group_by_tile(df: DataFrame, shard: Column, block: Column) -> GroupedData:
        tiled = df.select("*", shard.alias("shard"), block.alias("block"))
        task_id = ((col("shard") * num_blocks + col("block")) % num_tasks).cast("int")
        keyed = tiled.withColumns({"task": task_id, "length": size("embedding")})
        # Tiles are small but compute-heavy, so fix the partitioning to stop Spark coalescing them.
        partitioned = keyed.repartitionById(num_tasks, "task").distinct()
        return partitioned.groupBy("task", "shard", "block", "length")

    query_groups = group_by_tile(
        queries, _explode_partition_ids(num_shards), _hash_partition_id(num_blocks)
    )
    vector_groups = group_by_tile(
        vectors, _hash_partition_id(num_shards), _explode_partition_ids(num_blocks)
    )
    matches = query_groups.cogroup(vector_groups).applyInArrow(
        search_tile, from_arrow_schema(_RESULT_SCHEMA)
    )
    merged = matches.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    top_k = top_per_group(merged, ["query_id"], [desc("score"), "vec_id"], k)
    return top_k.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    is_nonzero = exists("embedding", lambda x: x != 0)
    valid_df = df.where(col("vec_id").isNotNull() & is_finite & is_nonzero)
    return valid_df.select(col("vec_id").cast("long"), "embedding").toDF(
        "vec_id", "embedding"
    )


def _estimate_num_partitions(df: DataFrame, values_per_partition: int) -> int:
    return math.ceil(
        (df.agg(F.sum(size("embedding"))).first()[0] or 1) / values_per_partition
    )


def _hash_partition_id(num_partitions: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(num_partitions))


def _explode_partition_ids(num_partitions: int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(num_partitions - 1)))


def _search_shard(
    queries: pa.Table, shard: pa.Table, k: int, config: LshConfig
) -> pa.Table:
    if not len(queries) or not len(shard):
        return _RESULT_SCHEMA.empty_table()
    shard = shard.sort_by("vec_id")
    ids = shard["vec_id"].to_numpy()
    index = ShardIndex(
        _to_embedding_matrix(shard), k + np.count_nonzero(ids[1:] == ids[:-1]), config
    )
    results = []
    for query_id, query in zip(
        queries["vec_id"].to_numpy(), _to_embedding_matrix(queries), strict=True
    ):
        self_matches = np.arange(
            ids.searchsorted(query_id), ids.searchsorted(query_id, "right")
        )
        rows, scores, _ = index.search(query, skip=self_matches)
        top_k = np.sort(np.unique(ids[rows], return_index=True)[1])[:k]
        results.append((np.full(len(top_k), query_id), ids[rows[top_k]], scores[top_k]))
    return pa.table(
        [np.concatenate(column) for column in zip(*results, strict=True)],
        schema=_RESULT_SCHEMA,
    )


def _to_embedding_matrix(table: pa.Table) -> np.ndarray:
    values = table["embedding"].combine_chunks().flatten().to_numpy()
    return values.astype(np.float64).reshape(len(table), -1)
