"""Test that validation avoids shuffling payloads, even if dimensions are too large to broadcast."""

from unittest.mock import patch

import pytest

from listenlake.operators import joins
from listenlake.plans.passing import publish_passing_rows
from listenlake.plans.warehouse import Warehouse
from listenlake.sources import scratch
from listenlake.sources.inputs import (
    RAW_EPISODES_SCHEMA,
    RAW_USERS_SCHEMA,
    create_dataframe,
)
from listenlake.sources.location import Location
from tests.support import (
    make_payload,
    make_raw_events,
    sorted_rows,
    shuffled_columns,
    stopped_at,
)


@pytest.mark.parametrize(("keys", "shuffles"), [(100, 0), (0, 2)])
def test_payloads_are_shuffled_only_when_unknown_ids_exceed_broadcast_limit(
    spark, tmp_path, keys, shuffles
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    root = Location(session, str(tmp_path))
    source = Warehouse(root / "source")
    target = Warehouse(root / "target")
    expected_rejections = {
        make_payload("stranger"): "relationships",
        make_payload(episode=""): "relationships",
        make_payload("stranger", time="2019-01-01T00:00:00Z"): "accepted_range",
        make_payload(None): "invalid",
    }
    source.store_raw(
        "raw_event_files",
        make_raw_events(
            session, [make_payload(), make_payload(), *expected_rejections]
        ),
    )
    source.store_raw(
        "raw_users",
        create_dataframe(session, [("u", None, "DE")] * 2, RAW_USERS_SCHEMA),
    )
    episodes = create_dataframe(
        session, [("e", "p", None, None, "60")], RAW_EPISODES_SCHEMA
    )
    source.store_raw("raw_episodes", episodes)
    with (
        patch.object(joins, "BROADCAST_KEYS", keys),
        patch.object(
            target.raw_events, "replace", wraps=target.raw_events.replace
        ) as replace_spy,
        patch.object(scratch, "_copy", wraps=scratch._copy) as copy_spy,
        stopped_at(target, "rebuild"),
    ):
        publish_passing_rows(source, target, root / "exports")
    written_dfs = [
        call.args[0] for call in (*copy_spy.call_args_list, replace_spy.call_args)
    ]
    assert (
        sum("data" in columns for df in written_dfs for columns in shuffled_columns(df))
        == shuffles
    )
    assert (
        sorted_rows(target.raw("raw_event_files").select("data"))
        == [(make_payload(),)] * 2
    )
    rejected = session.read.parquet(
        (target.root / "set_aside" / "table=raw_event_files").path
    )
    assert sorted_rows(rejected.select("data", "outcome")) == sorted(
        expected_rejections.items()
    )
