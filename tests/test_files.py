"""Tests for event file ingestion, CSV parsing and exports. The malformed lines are synthetic."""

import csv
import gzip
import random
from datetime import date

import pytest

from listenlake.models.marts import TOP_EPISODES_SCHEMA, USER_SESSION_METRICS_SCHEMA
from listenlake.sources.csv_files import MissingColumnsError, read_text_csv
from listenlake.sources.event_files import (
    LoadReport,
    MalformedLineError,
    RawEventTable,
    load_event_files,
)
from listenlake.sources.exports import export_top_episodes, unload
from listenlake.sources.inputs import create_dataframe
from listenlake.sources.landing import list_files
from listenlake.sources.location import Location
from tests.awkward_tables import TITLES, USERS
from tests.support import data_files, sorted_rows, stopped_at


def test_loading_file_twice_duplicates_rows(spark, folder, tmp_path):
    (tmp_path / "events.log").write_bytes(b' {"a":1} \r\n\n7\n{broken\n"no line end"')
    for _ in range(2):
        report = load_event_files(
            spark, str(tmp_path / "events.log"), str(tmp_path / "raw")
        )
        assert report == LoadReport(loaded=3, blank=1, rejected=1)
    raw_table = RawEventTable(folder / "raw")
    assert sorted_rows(
        raw_table.read().groupBy("data", "source_file_name").count()
    ) == [(line, "events.log", 2) for line in (' {"a":1} ', '"no line end"', "7")]
    assert sorted_rows(
        raw_table.rejected.read().select("data", "source_file_name")
    ) == 2 * [("{broken", "events.log")]


def test_loads_compressed_files_and_arbitrary_file_names(folder, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.jsonl.gz").write_bytes(gzip.compress(b"1\n"))
    (folder / "in" / "_b").write_text("2\n")
    (tmp_path / "in" / "_SUCCESS").touch()
    (tmp_path / "in" / "plain.jsonl.gz").write_text("3\n")
    (tmp_path / "in" / "events-10:00:00.jsonl").write_text("4\n")
    (tmp_path / "in" / "10:00/very/deep/down").mkdir(parents=True)
    (tmp_path / "in" / "10:00/very/deep/down/c").write_text("5\n")
    raw_table = RawEventTable(folder / "raw")
    assert raw_table.load(folder / "in") == LoadReport(loaded=5)
    assert [data for (data,) in sorted_rows(raw_table.read().select("data"))] == list(
        "12345"
    )
    assert raw_table.load(folder / "in" / "_b") == LoadReport(loaded=1)


def test_failed_strict_load_writes_nothing(folder, tmp_path):
    (tmp_path / "events.jsonl").write_text("{}\n{} {}\n")
    raw_table = RawEventTable(folder / "raw")
    with pytest.raises(MalformedLineError, match="events.jsonl"):
        raw_table.load(folder / "events.jsonl", strict=True)
    assert raw_table.read().isEmpty()
    with pytest.raises(FileNotFoundError):
        raw_table.load(folder / "missing")


@pytest.mark.parametrize("after", [False, True])
def test_resumed_load_ingests_each_line_exactly_once(folder, tmp_path, after):
    (tmp_path / "in").mkdir()
    for name in "123":
        (tmp_path / "in" / name).write_text(f"{name}\n{name}\nbad {name}\n")
    raw_table = RawEventTable(folder / "raw")
    with stopped_at(raw_table, "adopt", after=after):
        raw_table.load_once(list_files(folder / "in"), files_per_load=2)
    (tmp_path / "in" / "0").write_text("0\n")
    raw_table.load_once(list_files(folder / "in"))
    assert [data for (data,) in sorted_rows(raw_table.read().select("data"))] == list(
        "0112233"
    )
    assert raw_table.rejected.read().count() == 3


@pytest.mark.parametrize(
    ("line_end", "encoding"), [("\n", "utf-8"), ("\r\n", "utf-8-sig")]
)
def test_csv_values_round_trip(folder, tmp_path, line_end, encoding):
    texts = [
        text for text in (*TITLES, *USERS, "NA", "x" * 10_000) if isinstance(text, str)
    ]
    with open(tmp_path / "in.csv", "w", newline="", encoding=encoding) as file:
        writer = csv.writer(file, lineterminator=line_end)
        writer.writerows(
            [("last", "unused", "first"), *((text, 0, text) for text in texts)]
        )
    loaded_df = read_text_csv(folder / "in.csv", "first string, last string")
    assert sorted_rows(loaded_df) == [
        (text or None, text or None) for text in sorted(texts)
    ]


def test_multiline_csv_is_read_in_parallel(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 1_000)
    rng = random.Random(1)
    fragments = ["\r\n", "\n", '"', ",", "a", "1,b\n"]
    rows = [
        (str(n), "x" + "".join(rng.choices(fragments, k=n % 40))) for n in range(500)
    ]
    rows.append(("spans splits", "line\n" * 900))
    with open(tmp_path / "in.csv", "w", newline="") as file:
        csv.writer(file).writerows([("id", "text"), *rows, rows[0]])
    assert (
        session.read.text(str(tmp_path / "in.csv"), lineSep="\n").rdd.getNumPartitions()
        > 20
    )
    loaded_df = read_text_csv(
        Location(session, str(tmp_path / "in.csv")), "id string, text string"
    )
    assert sorted_rows(loaded_df) == sorted([*rows, rows[0]])


@pytest.mark.parametrize(
    "other", ["a,b\n1\n", "a,b\n1,2,3\n", 'a,b\n1,"open\n2,3\n', "b,a\n1,2\n"]
)
def test_malformed_csv_fails_on_read(folder, tmp_path, other):
    (tmp_path / "good.csv").write_text("a,b\n1,2\n")
    (tmp_path / "other.csv").write_text(other)
    with pytest.raises(Exception, match="Malformed record"):
        sorted_rows(read_text_csv(folder, "a string, b string"))


@pytest.mark.parametrize("content", ["user_id,land\n1,DE\n", ""])
def test_csv_missing_schema_column_is_rejected(folder, tmp_path, content):
    (tmp_path / "in.csv").write_text(content)
    with pytest.raises(MissingColumnsError, match="country"):
        read_text_csv(folder / "in.csv", "user_id string, country string")


def test_episode_export_is_sorted_quoted_and_overwrites_previous(
    spark, folder, tmp_path
):
    mart_rows = [
        (" pad ", 2, 1, 0.5),
        ('a,"b"', 3, 0, 0.0),
        ("", 1, 1, 1.0),
        ("x\ry", 4, 1, 0.25),
    ]
    export_top_episodes(
        create_dataframe(spark, [("old", 1, 1, 1.0)], TOP_EPISODES_SCHEMA),
        folder / "a/b",
    )
    export_top_episodes(
        create_dataframe(spark, mart_rows, TOP_EPISODES_SCHEMA), folder / "a/b"
    )
    assert b"".join(
        part.read_bytes() for part in sorted(tmp_path.glob("a/b/*/*.csv"))
    ) == (
        b"episode_id,unique_plays,unique_completions,completion_rate\n"
        b'"",1,1,1.000\n pad ,2,1,0.500\n"x\ry",4,1,0.250\n"a,""b""",3,0,0.000\n'
    )


def test_unload_overwrites_target_with_filtered_rows(spark, folder):
    days = [date(2025, 7, day) for day in (1, 2, 3)]
    mart_df = create_dataframe(
        spark, [("", 1.5, 2, day, day) for day in days], USER_SESSION_METRICS_SCHEMA
    )
    unload(mart_df, "true", folder / "out", by="last_session_date")
    exported_df = unload(
        mart_df, "day(last_session_date) > 1", folder / "out", by="last_session_date"
    )
    assert sorted_rows(exported_df) == sorted_rows(mart_df)[1:]
    assert {file.parent.name for file in data_files(folder / "out")} == {
        f"last_session_date={day}" for day in days[1:]
    }


def test_unload_does_not_overwrite_unrelated_files(spark, folder):
    mart_df = create_dataframe(spark, [], USER_SESSION_METRICS_SCHEMA)
    (folder / "notes.txt").write_text("keep")
    for target in (folder, folder / "notes.txt"):
        with pytest.raises(FileExistsError, match="notes.txt"):
            unload(mart_df, "true", target, by="last_session_date")
    assert (folder / "notes.txt").read_text() == "keep"
