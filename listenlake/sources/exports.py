"""Export marts for use outside the warehouse."""

from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from listenlake.models.marts import (
    TOP_EPISODES_SCHEMA,
    USER_SESSION_METRICS_SCHEMA,
    completion_rate_desc_order,
)
from listenlake.session import run_concurrently
from listenlake.sources.csv_files import read_written_csv, write_csv
from listenlake.sources.location import Location
from listenlake.sources.tables import PartitionedTable, published_location

# The completion rate is read as a string to preserve the three decimal places it is written with.
EXPORT_SCHEMAS = {
    "mart_top_episodes": TOP_EPISODES_SCHEMA.replace(
        "completion_rate double", "completion_rate string"
    ),
    "mart_user_session_metrics": USER_SESSION_METRICS_SCHEMA,
}


def export_top_episodes(mart: DataFrame, folder: Location) -> None:
    """Write the episode mart as CSV, sorted by descending completion rate (three decimal places)."""
    formatted_df = mart.withColumn(
        "completion_rate", col("completion_rate").cast("decimal(4,3)")
    )
    write_csv(
        formatted_df,
        published_location(folder, "mart_top_episodes"),
        completion_rate_desc_order(),
    )


def export_marts(marts: dict[str, DataFrame], folder: Location) -> None:
    """Write both KPI marts as CSV to `table=<name>` folders, overwriting previous exports."""
    episode_mart_name, user_mart_name = EXPORT_SCHEMAS
    export_tasks = [
        partial(export_top_episodes, marts[episode_mart_name], folder),
        partial(
            write_csv, marts[user_mart_name], published_location(folder, user_mart_name)
        ),
    ]
    run_concurrently(folder.spark, export_tasks)


def read_export(folder: Location, name: str) -> DataFrame:
    """Read a CSV export using its schema from `EXPORT_SCHEMAS`."""
    return read_written_csv(published_location(folder, name), EXPORT_SCHEMAS[name])


def unload(
    mart: DataFrame, condition: Column | str, target: Location, by: str
) -> DataFrame:
    """Overwrite `target` with the mart rows that match `condition`, and read them back.

    The output is Parquet, partitioned by the column `by`. Raises `FileExistsError` if the target
    contains anything other than a previous unload partitioned by that column.
    """
    if target.is_file():
        raise FileExistsError(target.path)
    for entry in target.glob("*"):
        if not unquote(entry.name).startswith(
            (f"{by}=", "_SUCCESS", ".spark-staging-")
        ):
            raise FileExistsError(f"{entry.path} is no part of an unload by {by}")
    table = PartitionedTable(target, mart.schema.toNullable().toDDL(), partition=by)
    table.replace(mart.filter(condition))
    return table.read()
