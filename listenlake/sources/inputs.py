"""Schemas and readers for the warehouse's raw input tables."""

from collections.abc import Iterable, Sequence
from datetime import date, datetime
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from listenlake.functions.times import timestamp_literal
from listenlake.sources.location import Location

RAW_EVENTS_SCHEMA = (
    "data string, source_file_loaded_at timestamp, source_file_name string"
)
RAW_USERS_SCHEMA = "user_id string, signup_date string, country string"
RAW_EPISODES_SCHEMA = (
    "episode_id string, podcast_id string, title string, release_date string, "
    "duration_seconds string"
)
PRODUCER_RECORDS_SCHEMA = "record_id bigint, received_at timestamp, payload string"

SCHEMAS = {
    "raw_event_files": RAW_EVENTS_SCHEMA,
    "raw_users": RAW_USERS_SCHEMA,
    "raw_episodes": RAW_EPISODES_SCHEMA,
    "user_extracts": f"extract_date date, {RAW_USERS_SCHEMA}",
    "episode_extracts": f"extract_date date, {RAW_EPISODES_SCHEMA}",
    "producer_records": PRODUCER_RECORDS_SCHEMA,
}


@cache
def parse_schema(schema: str) -> StructType:
    """Parse a DDL schema string. The result is cached and shared, so it must not be mutated."""
    return StructType.fromDDL(schema)


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the raw table `<table_name>.parquet` from `data_dir`."""
    location = Location(spark, str(data_dir)) / f"{table_name}.parquet"
    return spark.read.schema(SCHEMAS[table_name]).parquet(location.literal)


def filter_by_load_time(
    raw_df: DataFrame,
    since: date | datetime | None = None,
    before: date | datetime | None = None,
) -> DataFrame:
    """Filter raw events to those loaded in `[since, before)`. Both bounds are optional."""
    loaded_at = col("source_file_loaded_at")
    if since is not None:
        raw_df = raw_df.where(loaded_at >= timestamp_literal(since))
    if before is not None:
        raw_df = raw_df.where(loaded_at < timestamp_literal(before))
    return raw_df


def create_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of job metadata, using Arrow to avoid starting a Python worker."""
    spark_schema = parse_schema(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
