"""SCD type 2 history, change feeds and latest state for dimensions with nightly full extracts.

Extracts have an `extract_date` and the columns of the raw users or episodes file. An extract can
be truncated, so an id that is missing from it is never deleted from a dimension.
"""

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    isnull,
    lag,
    lead,
    lit,
    posexplode,
    regexp_extract,
    struct,
    when,
)

from listenlake.functions.times import date_literal, timestamp_ntz_literal, start_of_day
from listenlake.models.dimensions import deduplicate_dimension
from listenlake.models.staging import stg_episodes, stg_users
from listenlake.sources.csv_files import read_text_csv
from listenlake.sources.inputs import create_dataframe, parse_schema
from listenlake.sources.keyed_table import KeyedTable
from listenlake.sources.location import Location


class OutdatedExtractError(ValueError):
    """Raised when an extract is older than the latest one already merged into the history."""


@dataclass(frozen=True)
class DimensionSpec:
    """A dimension's key, tracked attributes and the staging function that casts its extracts."""

    key: str
    attribute_schema: str
    stage: Callable[[DataFrame], DataFrame]

    @property
    def attributes(self) -> list[str]:
        return parse_schema(self.attribute_schema).fieldNames()

    @property
    def schema(self) -> str:
        return f"{self.key} string, {self.attribute_schema}"

    def read_extract(self, source: Location, extract_date: date) -> DataFrame:
        """Read one CSV extract and tag its rows with `extract_date`."""
        rows = read_text_csv(source, self.schema)
        return rows.select(date_literal(extract_date).alias("extract_date"), "*")

    def read_extracts(self, source: Location) -> DataFrame:
        """Read CSV extracts from subfolders whose names end in the extract date (yyyy-MM-dd)."""
        rows = read_text_csv(source, self.schema, file_column="file")
        extract_date = regexp_extract("file", r"(\d{4}-\d{2}-\d{2})/[^/]*$", 1).cast(
            "date"
        )
        return rows.select(extract_date.alias("extract_date"), "*").drop("file")

    def reduce(self, extracts: DataFrame) -> DataFrame:
        """Stage and deduplicate extracts to one row per extract date and non-null id."""
        return deduplicate_dimension(
            self.stage(extracts), self.key, within=["extract_date"]
        )


USERS = DimensionSpec("user_id", "signup_date date, country string", stg_users)
EPISODES = DimensionSpec(
    "episode_id",
    "podcast_id string, title string, release_date date, duration_seconds int",
    stg_episodes,
)
DIMENSIONS = {"users": USERS, "episodes": EPISODES}


def get_extract_dates(extracts: DataFrame) -> list[date]:
    """Return the distinct extract dates in ascending order."""
    return sorted(
        day for (day,) in extracts.select("extract_date").distinct().collect()
    )


def build_scd2_history(extracts: DataFrame, dimension: DimensionSpec) -> DataFrame:
    """Build SCD type 2 history from deduplicated extracts, with a new version on each change.

    A version is valid from the start of its extract date until the next version; the current one
    has a null `valid_to`. Each id has one row per date, so window partitions stay small.
    """
    window = Window.partitionBy(dimension.key).orderBy("extract_date")
    values = struct(*dimension.attributes)
    flagged = extracts.withColumn("opens", ~values.eqNullSafe(lag(values).over(window)))
    return flagged.filter("opens").select(
        dimension.key,
        *dimension.attributes,
        start_of_day(col("extract_date")).alias("valid_from"),
        start_of_day(lead("extract_date").over(window)).alias("valid_to"),
    )


def change_feed(extracts: DataFrame, dimension: DimensionSpec) -> DataFrame:
    """Return the inserts, updates and deletes between each extract and the next available one."""
    extract_dates = get_extract_dates(extracts)
    date_pairs = create_dataframe(
        extracts.sparkSession,
        zip(extract_dates, [*extract_dates[1:], None], strict=False),
        "extract_date date, next_night date",
    )
    # Each row is the new side of its own extract's diff and the old side of the next extract's.
    sides = posexplode(array("next_night", "extract_date")).alias("is_new", "night")
    values = struct(*dimension.attributes)
    compared = (
        dimension.reduce(extracts)
        .join(date_pairs, "extract_date")
        .select(dimension.key, values.alias("values"), sides)
        .filter(col("night").isNotNull())
        .groupBy(col("night").alias("extract_date"), dimension.key)
        .agg(
            F.max(when(col("is_new") == 0, col("values"))).alias("old"),
            F.max(when(col("is_new") == 1, col("values"))).alias("new"),
        )
    )
    change_type = (
        when(isnull("old"), "insert").when(isnull("new"), "delete").otherwise("update")
    )
    return compared.filter("NOT (old <=> new)").select(
        "extract_date",
        dimension.key,
        change_type.alias("change_type"),
        *(
            col(side)[name].alias(f"{side}_{name}")
            for side in ("old", "new")
            for name in dimension.attributes
        ),
    )


class DimensionHistory(KeyedTable):
    """The SCD type 2 history table of a dimension."""

    def __init__(self, location: Location, dimension: DimensionSpec):
        schema = f"{dimension.schema}, valid_from timestamp_ntz, valid_to timestamp_ntz"
        super().__init__(location, schema, [dimension.key, "valid_from"])
        self.dimension = dimension

    def current(self) -> DataFrame:
        """Return the current version of each id."""
        return self.read().filter(col("valid_to").isNull())

    def apply(self, extracts: DataFrame) -> None:
        """Merge one or more extracts, closing changed versions and opening new ones.

        A redelivered extract for the latest date replaces the earlier delivery as if it had never
        arrived, and an identical one writes nothing. An older date raises `OutdatedExtractError`.
        """
        last_applied = get_latest_extract_date(self)
        extract_dates = get_extract_dates(extracts)
        if not extract_dates:
            return
        if extract_dates[0] < last_applied:
            raise OutdatedExtractError(
                f"The history reaches {last_applied}, which is after {extract_dates[0]}"
            )
        self.recover()
        start = timestamp_ntz_literal(extract_dates[0])
        before = self.read().filter(isnull("valid_to") | (col("valid_to") == start))
        prior_versions = before.filter(col("valid_from") < start)
        prior_versions = prior_versions.withColumn(
            "extract_date", col("valid_from").cast("date")
        )
        incoming = self.dimension.reduce(extracts)
        after = build_scd2_history(
            incoming.union(prior_versions.select(*incoming.columns)), self.dimension
        )
        self.merge_difference(before, after, _make_merge_token(extract_dates[-1]))


class LatestDimension(KeyedTable):
    """An SCD type 1 dimension with the latest known attributes of every id ever seen."""

    def __init__(self, location: Location, dimension: DimensionSpec):
        schema = f"{dimension.schema}, first_seen date, last_seen date"
        super().__init__(location, schema, [dimension.key])
        self.dimension = dimension

    def with_presence(self) -> DataFrame:
        """Return the dimension with an `in_latest_extract` flag for each id."""
        latest_date = date_literal(get_latest_extract_date(self))
        return self.read().withColumn(
            "in_latest_extract", col("last_seen") == latest_date
        )

    def apply(self, extracts: DataFrame) -> None:
        """Upsert extracts in any order. An older extract never overwrites a newer one's values.

        A corrected extract overwrites the values for its date and adds any previously missing ids.
        """
        extract_dates = get_extract_dates(extracts)
        if not extract_dates:
            return
        extract_date = col("extract_date")
        incoming = self.dimension.reduce(extracts).withColumns(
            {"first_seen": extract_date, "last_seen": extract_date, "new": lit(True)}
        )
        before = self.read(matching=extracts.select(*self.keys))
        merged = (
            before.withColumn("new", lit(False))
            .union(incoming.select(*self.columns, "new"))
            .groupBy(*self.keys)
            .agg(
                F.min("first_seen").alias("first_seen"),
                F.max(struct("last_seen", "new", *self.dimension.attributes)).alias(
                    "latest"
                ),
            )
        )
        token = _make_merge_token(max(extract_dates[-1], get_latest_extract_date(self)))
        self.merge_difference(before, merged.select("*", "latest.*"), token)


def get_latest_extract_date(table: DimensionHistory | LatestDimension) -> date:
    """Return the latest extract date merged into `table`, or `date.min` if there is none."""
    token = table.latest_token()
    return date.fromisoformat(token.partition("_")[0]) if token else date.min


def _make_merge_token(latest_date: date) -> str:
    """Return a unique merge token prefixed with the latest extract date.

    Extracts are compared by content, so every merge gets a new token.
    """
    return f"{latest_date}_{uuid.uuid4().hex}"
