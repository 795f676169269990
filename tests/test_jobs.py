"""End-to-end tests for the full refresh, nightly run and CLI on small inputs."""

import os
from dataclasses import replace
from datetime import UTC, date, datetime
from unittest.mock import patch

import pytest

from listenlake import cli
from listenlake.plans import queries
from listenlake.plans.nightly import IncompleteLoadError, get_check_history, nightly_run
from listenlake.plans.observability import get_monitoring_table
from listenlake.plans.refresh import Refresh, full_refresh
from listenlake.plans.warehouse import Warehouse
from listenlake.sources.exports import export_marts, read_export
from tests.support import (
    data_files,
    make_payload,
    make_raw_events,
    sorted_rows,
    stopped_at,
)

MARCH_1 = date(2025, 3, 1)


@pytest.fixture
def deliver(tmp_path):
    """Write valid CSV inputs and return a function that adds an event file to the landing directory."""
    (tmp_path / "users.csv").write_text(
        "user_id,signup_date,country\nu,2024-01-01,NA\n"
    )
    (tmp_path / "episodes.csv").write_text(
        "episode_id,podcast_id,title,release_date,duration_seconds\ne,p,Pilot,2024-01-01,60\n"
    )

    def write_event_file(day: int, *lines: str) -> None:
        file = tmp_path / "landing" / "raw_events" / f"202503{day:02d}" / "events.jsonl"
        file.parent.mkdir(parents=True)
        file.write_text("\n".join(lines))
        os.utime(file, 2 * (datetime(2025, 3, day, tzinfo=UTC).timestamp(),))

    return write_event_file


@pytest.fixture
def paths(folder):
    return [
        folder / name for name in ("landing", "users.csv", "episodes.csv", "exports")
    ]


def exported_listeners(folder) -> list[tuple]:
    return sorted_rows(read_export(folder / "exports", "mart_user_session_metrics"))


def test_refresh_resumes_after_interruption_and_exports(spark, folder, paths, deliver):
    deliver(2, make_payload(duration=10), make_payload(duration=10))
    deliver(3, make_payload(kind="complete", duration=5))
    warehouse = Warehouse(folder / "warehouse")
    warehouse.raw_events.append(
        make_raw_events(spark, [make_payload(user="earlier")]), "earlier"
    )
    refresh = Refresh(warehouse, *paths, run_id="nightly-1", files_per_load=1)
    with stopped_at(warehouse.raw_events, "adopt", call=2):
        refresh.run()
    assert warehouse.raw("raw_event_files").count() == 2
    user_files_before = data_files(warehouse.root / "raw" / "table=raw_users")

    replace(refresh, warehouse=Warehouse(warehouse.root)).run()
    assert data_files(warehouse.root / "raw" / "table=raw_users") == user_files_before
    assert exported_listeners(folder) == [("u", 25.0, 1, MARCH_1, MARCH_1)]
    assert sorted_rows(refresh.summary().groupBy("status").count()) == [("ok", 16)]
    assert get_monitoring_table(warehouse, "test_results").read().count() == 24
    assert sorted_rows(spark.sql("SELECT session_duration FROM int_user_sessions")) == [
        (25,)
    ]


def test_failing_checks_block_export_but_not_marts(folder, paths, deliver):
    deliver(2, make_payload(user="stranger"))
    warehouse = Warehouse(folder / "warehouse")
    assert sorted_rows(full_refresh(warehouse, *paths).filter("status != 'ok'")) == [
        ("export", "mart_top_episodes", None, "blocked"),
        ("export", "mart_user_session_metrics", None, "blocked"),
        ("test", "check_report", 1, "failed"),
    ]
    assert warehouse.mart("fact_user_events").count() == 1
    assert not (folder / "exports").exists()
    assert not warehouse.monitoring.exists()


def test_missing_events_path_changes_nothing(spark, folder, paths, deliver):
    warehouse = Warehouse(folder / "warehouse")
    warehouse.raw_events.append(make_raw_events(spark, [make_payload()]), "earlier")
    files_before = data_files(warehouse.root)
    with pytest.raises(FileNotFoundError, match="landing"):
        full_refresh(warehouse, *paths)
    assert data_files(warehouse.root) == files_before


def test_malformed_csv_and_failed_export_preserve_existing_data(
    spark, folder, paths, deliver, tmp_path
):
    _, users, episodes, exports = paths
    warehouse = Warehouse(folder / "warehouse")
    warehouse.load_reference_files(users, episodes)
    warehouse.raw_events.append(
        make_raw_events(spark, [make_payload(duration=3)]), "earlier"
    )
    warehouse.rebuild()
    warehouse.export(exports)

    (tmp_path / "users.csv").write_text(
        "user_id,signup_date,country\nv,2024-01-01,DE\nshort\n"
    )
    with pytest.raises(Exception, match="Malformed record 2"):
        warehouse.load_reference_files(users, episodes)
    assert sorted_rows(warehouse.raw("raw_users")) == [("u", "2024-01-01", "NA")]
    failing_predicate = "isnull(assert_true(rand() > 1, 'broken row'))"
    with pytest.raises(Exception, match="broken row"):
        export_marts(
            {
                name: mart_df.filter(failing_predicate)
                for name, mart_df in warehouse.models().items()
            },
            exports,
        )
    assert exported_listeners(folder) == [("u", 3.0, 1, MARCH_1, MARCH_1)]


def test_nightly_run_processes_rows_exactly_once_across_interruptions(
    folder, paths, deliver
):
    landing, users, episodes, exports = paths
    warehouse = Warehouse(folder / "warehouse")
    warehouse.load_reference_files(users, episodes)
    warehouse.rebuild()
    deliver(2, make_payload(duration=1))
    deliver(
        3,
        make_payload(time="2025-03-01T11:00:00Z", duration=2),
        make_payload(episode="unknown"),
    )
    deliver(
        4,
        make_payload(time="2025-03-01T10:30:00Z", kind="complete"),
        make_payload(duration=4),
    )

    with stopped_at(warehouse.events.listeners, "refresh"):
        nightly_run(warehouse, landing, datetime(2025, 3, 3), exports)
    assert warehouse.raw_events.read().count() == 1
    with stopped_at(warehouse.events.parsed, "append"):
        nightly_run(warehouse, landing, datetime(2025, 3, 4), exports)
    result = nightly_run(warehouse, landing, datetime(2025, 3, 5), exports)

    assert [row.check_name for row in result.failed] == ["relationships"]
    assert exported_listeners(folder) == [("u", 7.0, 1, MARCH_1, MARCH_1)]
    assert sorted_rows(warehouse.mart("mart_top_episodes")) == [
        ("e", 1, 1, 1.0),
        ("unknown", 1, 0, 0.0),
    ]
    assert sorted_rows(warehouse.events.fact.read().select("duration")) == [
        (None,),
        (None,),
        (2,),
        (4,),
    ]

    mart_files_before = data_files(warehouse.marts)
    nightly_run(warehouse, landing, datetime(2025, 3, 5), exports)
    assert data_files(warehouse.marts) == mart_files_before
    assert get_check_history(warehouse).read().count() == 24

    warehouse.truncate_raw()
    nightly_run(warehouse, landing, datetime(2025, 3, 3), exports)
    assert exported_listeners(folder) == [("u", 1.0, 1, MARCH_1, MARCH_1)]


def test_nightly_run_does_not_build_marts_on_incomplete_load(folder, paths, deliver):
    deliver(2, make_payload())
    warehouse = Warehouse(folder / "warehouse")
    with patch.object(warehouse.raw_events, "load_once"), pytest.raises(
        IncompleteLoadError
    ):
        nightly_run(warehouse, paths[0], datetime(2025, 3, 3), paths[3])
    assert not warehouse.marts.exists()


def test_cli_end_to_end(spark, tmp_path, deliver, capsys):
    def run_cli(command: str, *extra_args: str) -> int:
        return cli.main(
            [*(arg.replace("~", str(tmp_path)) for arg in command.split()), *extra_args]
        )

    deliver(2, make_payload(duration=4321), make_payload(kind="skip"), "not JSON")
    assert run_cli("load-csv ~/w --users ~/users.csv --episodes ~/episodes.csv") == 0
    assert run_cli("load-events ~/w --events ~/landing") == 0
    assert "2 rows loaded, 0 blank, 1 set aside" in capsys.readouterr().out
    assert run_cli("load-events ~/w --events ~/landing --strict") == 2
    assert run_cli("build ~/w") == 0
    assert (
        run_cli(
            "unload-slice ~/w dim_users --where true --target ~/slice --by",
            "Signup Date",
        )
        == 0
    )
    assert (tmp_path / "slice" / "Signup Date=2024-01-01").is_dir()
    assert run_cli("gate ~/w") == 1
    assert run_cli("sql ~/w", "SELECT `Duration` FROM fact_user_events") == 0
    assert "4321" in capsys.readouterr().out
    assert run_cli("stream-feed ~/w sessions --catch-up") == 0
    assert "4321" in capsys.readouterr().out

    deliver(3, make_payload(kind="complete", duration=8765))
    assert run_cli("nightly ~/w --landing ~/landing --exports ~/exports") == 0
    deliver(4, make_payload(duration=91234))
    assert run_cli("stream-ingest ~/w --landing ~/landing --catch-up") == 0
    assert run_cli("sql ~/w", "SELECT sum(`Duration`) FROM fact_user_events") == 0
    assert "99999" in capsys.readouterr().out

    assert run_cli("snapshot ~/w users --extract ~/users.csv --date 2025-03-01") == 0
    assert run_cli("snapshot ~/w users --extract ~/users.csv --date 2025-02-28") == 2
    assert (
        run_cli(
            "sql ~/w", "SELECT country || play_seconds FROM country_listening_as_of"
        )
        == 0
    )
    assert "NA91234" in capsys.readouterr().out
    assert run_cli("history-mart ~/w") == run_cli("compact ~/w") == 0
    assert "NA|" in capsys.readouterr().out


def test_cli_passes_typed_parameters_to_query(spark, awkward_dir, tmp_path):
    output_path = str(tmp_path / "out")
    settings = ["--set", "as_of=2024-06-01", "--set", "days=100000"]
    assert (
        cli.main(["run", "churn", awkward_dir, *settings, "--save", output_path]) == 0
    )
    max_values_df = spark.read.parquet(output_path).selectExpr(
        "max(year(last_session_date))", "max(churned)"
    )
    assert sorted_rows(max_values_df) == [(2024, False)]
    with pytest.raises(SystemExit, match="as_of"):
        cli.main(["run", "churn", awkward_dir, "--set", "weeks=2"])
