from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col

from listenlake.operators.graph import connected_components
from listenlake.sources import scratch
from listenlake.sources.inputs import create_dataframe
from listenlake.sources.journal import Journal
from listenlake.sources.keyed_table import KeyedTable
from listenlake.sources.location import Location
from listenlake.sources.tables import LogTable, PartitionedTable, publish, truncate
from tests.support import data_files, sorted_rows, count_scanned_rows, stopped_at

SCHEMA = "key int, value int"


@pytest.fixture
def frame(spark):
    return lambda *rows: create_dataframe(spark, rows, SCHEMA)


def test_log_table_append_is_idempotent_and_hides_uncommitted_writes(folder, frame):
    table = LogTable(folder / "odd [name]*", SCHEMA)
    assert sorted_rows(table.read()) == []
    table.append(frame((1, 1)), "batch-1")
    with stopped_at(Location, "move_to", call=2):
        table.append(frame((2, 2)), "batch-11")
    assert sorted_rows(table.read()) == [(1, 1)]
    for token in ("batch-11", "batch-1", "batch-11"):
        table.append(frame((2, 2)), token)
    assert sorted_rows(table.read()) == [(1, 1), (2, 2)]
    with pytest.raises(ValueError, match="token"):
        table.append(frame(), "../elsewhere")


def test_truncated_table_is_empty_and_usable(folder, frame):
    table = LogTable(folder / "log", SCHEMA)
    truncate(table.location)
    table.append(frame((1, 1)), "a")
    truncate(table.location)
    assert sorted_rows(table.read()) == []
    table.append(frame((2, 2)), "a")
    assert sorted_rows(table.read()) == [(2, 2)]


def test_keyed_table_compaction_preserves_rows_and_tokens(folder, frame):
    table = KeyedTable(folder, SCHEMA, ["key"], buckets=2, compact_every=2)
    table.merge(frame((1, 10), (2, 20), (None, 30)), "a")
    table.merge(frame((1, 5), (2, 20)), "b", delete=col("key") == 2)
    table.add_counts(frame((None, 1), (3, 3)), "c")
    table.add_counts(frame((2, 2), (3, 3)), "d")
    table.add_counts(frame((None, 1), (3, 3)), "c")
    assert sorted_rows(table.read()) == [(None, 31), (1, 5), (2, 2), (3, 6)]
    table.compact([0, 1])
    table.add_counts(frame((None, 1)), "a")
    assert sorted_rows(
        folder.spark.read.parquet(folder.path).select("key", "value")
    ) == sorted_rows(table.read())


def test_keyed_table_never_exposes_uncommitted_writes(folder, frame):
    table = KeyedTable(folder, SCHEMA, ["key"], buckets=1)
    for token, key in (("a", 1), ("b", 2)):
        with stopped_at(PartitionedTable, "append", after=True):
            table.merge(frame((key, 0), (9, 9)), token)
        assert not table.has(token)
        table.merge(frame((key, key)), token)
    assert sorted_rows(table.read()) == [(1, 1), (2, 2)]


def test_keyed_table_limits_read_and_write_amplification_for_small_batches(
    spark, folder
):
    schema = "key string, value bigint"
    table = KeyedTable(folder, schema, ["key"], buckets=8, compact_every=4)
    table.replace(spark.range(800_000).selectExpr("string(id) AS key", "id AS value"))
    single_row_df = create_dataframe(spark, [("7", 1)], schema)
    matched_df = table.read(matching=single_row_df.select("key"))
    assert len(matched_df.inputFiles()) == 1
    assert count_scanned_rows(matched_df) <= 800_000 / 32
    for batch_id in range(5):
        files_before = data_files(folder)
        table.add_counts(single_row_df, f"batch-{batch_id}")
        assert len(
            {file.parent for file in files_before.keys() - data_files(folder).keys()}
        ) == (2 if batch_id >= 3 else 0)
    assert sorted_rows(table.read(matching=single_row_df.select("key"))) == [("7", 12)]


def test_journal_returns_latest_record_after_each_append(folder):
    journal = Journal(folder)
    assert journal.latest() is None
    for number in range(10):
        journal.append({"number": number})
        assert journal.latest() == {"number": number}
    assert [record["number"] for record in journal.newest_first()] == list(
        range(9, -1, -1)
    )


def test_failed_overwrite_leaves_data_files_unchanged(spark, folder, frame):
    partitioned_table = PartitionedTable(folder / "p", SCHEMA, "key")
    keyed_table = KeyedTable(folder / "k", SCHEMA, ["key"])
    failing_df = spark.range(0, 4, 1, 4).selectExpr(
        "int(id) AS key", "if(id = 3, raise_error('broken row'), 0) AS value"
    )
    for overwrite in (
        partitioned_table.replace,
        keyed_table.replace,
        lambda df: publish(df, folder, "plain"),
    ):
        overwrite(frame((1, 1), (5, 5)))
        files_before = data_files(folder)
        with pytest.raises(Exception, match="broken row"):
            overwrite(failing_df)
        assert data_files(folder) == files_before
    assert sorted_rows(keyed_table.read()) == [(1, 1), (5, 5)]
    partitioned_table.replace(frame((2, 2)))
    assert sorted_rows(partitioned_table.read()) == [(2, 2)]
    assert publish(frame(), folder, "plain").isEmpty()


def test_rewrite_affects_only_target_partitions_and_can_clear_a_partition(
    folder, frame
):
    table = PartitionedTable(folder / "table", SCHEMA, "key")
    table.replace(frame((1, 1), (2, 2), (3, 3)))
    files_before = data_files(table.location / "key=1")
    table.rewrite(
        [2, 3, 4],
        lambda existing_df: existing_df.filter("key = 2").union(frame((4, 4))),
    )
    assert sorted_rows(table.read()) == [(1, 1), (2, 2), (4, 4)]
    assert data_files(table.location / "key=1") == files_before


def test_insert_recovers_partition_after_interrupted_overwrite(folder, frame):
    table = PartitionedTable(folder / "table", SCHEMA, "key")
    table.replace(frame((1, 1)))
    # Simulate a crash between Spark's delete and rename: partition deleted, new rows still staged.
    staging_dir = table.location / ".spark-staging-1"
    frame((1, 9), (2, 2), (2, 3)).write.partitionBy("key").parquet(staging_dir.path)
    table.insert([2], frame((2, 3), (2, 4)).subtract)
    assert sorted_rows(table.read()) == [(1, 1), (2, 2), (2, 3), (2, 4)]


def test_insert_ignores_task_output_from_killed_job(folder, frame):
    table = PartitionedTable(folder / "table", SCHEMA, "key")
    orphaned_task_dir = table.location / "_temporary/0/task_1_0001_m_000000"
    frame((1, 1)).write.partitionBy("key").parquet(orphaned_task_dir.path)
    table.insert([1], frame((1, 1)).subtract)
    assert sorted_rows(table.read()) == [(1, 1)]


def test_materialized_writes_to_checkpoint_dir_and_cleans_up(spark, frame):
    with scratch.materialized(frame((1, 1))) as materialized_df:
        assert sorted_rows(materialized_df) == [(1, 1)]
        file = Location(spark, materialized_df.inputFiles()[0])
        assert scratch.checkpoint_root(spark).path.removeprefix("file:") in file.path
    assert not file.exists()


def test_connected_components_retains_only_final_checkpoint(spark, folder, monkeypatch):
    # Other applications may be writing to the session's checkpoint directory.
    monkeypatch.setattr(scratch, "checkpoint_root", lambda spark: folder)
    edges_df = spark.range(8).selectExpr("id AS one", "id + 1 AS other")
    assert connected_components(edges_df).count() == 8
    assert len(list(folder.glob("*"))) == 1


def test_checkpoint_root_does_not_fall_back_to_local_dir_on_cluster():
    cluster_session = Mock(**{"conf.get.return_value": None})
    cluster_session.sparkContext = Mock(
        master="yarn", **{"getCheckpointDir.return_value": None}
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.checkpoint_root(cluster_session)
