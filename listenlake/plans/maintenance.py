"""Warehouse maintenance jobs: quarantine replay and listener data erasure."""

import string
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, regexp_replace, translate, trim

from listenlake.functions.json_text import extract_text_fields
from listenlake.models.staging import Repairs
from listenlake.operators.joins import lookup
from listenlake.plans.warehouse import Warehouse
from listenlake.session import run_concurrently
from listenlake.sources.scratch import materialized


def tidy_event_type(text: Column) -> Column:
    """Trim surrounding spaces and lowercase ASCII letters."""
    return translate(trim(text), string.ascii_uppercase, string.ascii_lowercase)


def tidy_timestamp(text: Column) -> Column:
    """Trim surrounding spaces and replace a space after the date with the ISO 8601 `T`."""
    return regexp_replace(trim(text), r"(?s)\A(.{10}) ", "$1T")


FORMAT_REPAIRS: Repairs = {"event_type": tidy_event_type, "timestamp": tidy_timestamp}


def replay_quarantine(
    warehouse: Warehouse, repairs: Repairs = FORMAT_REPAIRS
) -> DataFrame:
    """Move quarantined rows that are valid after `repairs` into the models, and return them.

    Raw payloads are not modified, so the replay must be rerun after a full rebuild. It is
    idempotent: rerunning it, even after an interruption, never double-counts a row.
    """
    warehouse.catch_up()
    recovered_df = warehouse.events.replay(repairs)
    warehouse.refresh_views()
    return recovered_df


def with_user_id(raw: DataFrame) -> DataFrame:
    """Add the `user_id` from each raw event's payload, whether or not the event is valid."""
    return raw.select("*", extract_text_fields(col("data"), ["user_id"], ["user_id"]))


def erase_listeners(warehouse: Warehouse, user_ids: DataFrame) -> None:
    """Delete the given listeners from the raw tables, models and user history.

    `user_ids` must have a single column. IDs are matched exactly, and raw rows are deleted whether
    or not they are valid events. Affected files are rewritten. An interrupted run is safe to retry.

    This does not cover landing files, non-JSON lines (which have no user ID to match), earlier
    exports, or the live metrics directories, which must be rebuilt from scratch.
    """
    warehouse.catch_up()
    with materialized(user_ids.toDF("user_id").dropna().distinct()) as ids_to_erase:
        remaining_users = lookup(
            warehouse.raw("raw_users"), ids_to_erase, "user_id", "left_anti"
        )
        delete_jobs = [
            partial(warehouse.raw_events.commits.remove, ids_to_erase, with_user_id),
            partial(warehouse.store_raw, "raw_users", remaining_users),
            partial(warehouse.histories["users"].remove, ids_to_erase),
            partial(warehouse.events.erase, ids_to_erase),
        ]
        run_concurrently(warehouse.spark, delete_jobs)
    warehouse.catch_up()
