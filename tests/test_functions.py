"""Tests for column expressions. The malformed JSON is synthetic."""

import hashlib
import json
import random
from datetime import UTC, date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col

from listenlake.functions import json_text, parsing, times
from listenlake.functions.common import rounded_rate
from listenlake.models.staging import stg_user_events, stg_user_events_invalid
from listenlake.sources.inputs import create_dataframe
from tests.awkward_tables import NON_JSON_LINES, EDGE_CASE_PAYLOADS
from tests.support import make_raw_events, sorted_rows


def evaluate(spark, column_fn, values, data_type="string") -> dict:
    df = create_dataframe(spark, [(value,) for value in values], f"value {data_type}")
    return dict(
        sorted_rows(df.select("value", column_fn(col("value")).alias("result")))
    )


def is_strict_json(text: str) -> bool:
    try:
        json.loads(text, parse_constant=int)
    except ValueError:
        return False
    return True


def test_is_json_matches_strict_parser(spark):
    rng = random.Random(1)
    texts = [
        *NON_JSON_LINES,
        *EDGE_CASE_PAYLOADS,
        "NaN",
        "-Infinity",
        '1,"closed":true}',
        "1]}",
        "[1,]",
        "1.",
    ]
    valid_documents = ['{"a":[1,-2.5e3,{"b":null}],"c":"x\\n\\u00e9"}', "10", "true"]
    for _ in range(5_000):
        chars = list(rng.choice(valid_documents))
        for _ in range(rng.randint(1, 2)):
            index = rng.randrange(len(chars) + 1)
            chars[index : index + rng.randint(0, 1)] = rng.choice(
                "{}[],:\"'\\ \t01.e-+/x"
            )
        texts.append("".join(chars))
    results = evaluate(spark, json_text.is_json, texts)
    assert [text for text in texts if results[text] != is_strict_json(text)] == []


def test_is_blank_matches_unicode_whitespace(spark):
    expected = {
        "": True,
        " \t\n": True,
        "\u00a0\u2028\u3000\x85": True,
        "\u200b": False,
        " x": False,
    }
    assert evaluate(spark, json_text.is_blank, expected) == expected


def test_verbatim_fields_preserve_source_text(spark):
    literals = [
        "1e2",
        "1.50",
        "-0",
        "0",
        "-1E999",
        "true",
        '[1, "]" ]',
        '{"a": {"x": 1.0}}',
        "[]",
    ]
    expected = {
        f'{{"z":[{{"a":2.0}}], "a" : {value} ,"y":1}}': value for value in literals
    } | {
        '{"a":"1.50"}': "1.50",
        '{"a":"[\\u0041"}': "[A",
        '{"\\u0061":2.50}': "2.50",
        '{"a":1.10,"a":2.20}': "2.20",
        '{"a":1.10,"a":null}': None,
        '{"b":{"a":1.50}}': None,
        '[{"a":1.50}]': None,
    }
    assert (
        evaluate(
            spark,
            lambda text: json_text.extract_text_fields(text, ["a"], ["a"]),
            expected,
        )
        == expected
    )


@pytest.mark.parametrize(
    "extra",
    [
        *(f'"x":{"[" * depth}1{"]" * depth}' for depth in (0, 7, 50, 1_001, 20_000)),
        f'"x":{"9" * 5_000}',
        f'"{"k" * 60_000}":0',
    ],
    ids=len,
)
def test_extra_json_fields_do_not_affect_event_parsing(spark, extra):
    prefix = f'{{{extra},"episode_id":"e","timestamp":"2025-03-01T10:00:00","event_type":"play"'
    string_id_json = f'{prefix},"user_id":"1.50"}}'
    numeric_id_json = f'{prefix},"user_id":1.50}}'
    object_id_json = f'{prefix},"user_id":{{ {extra}}},"duration":1e2}}'
    raw_df = make_raw_events(spark, [string_id_json, numeric_id_json, object_id_json])
    event_id = hashlib.md5(b"1.50-e-2025-03-01T10:00:00-play").hexdigest()
    assert sorted_rows(stg_user_events(raw_df).select("event_id", "user_id")) == 2 * [
        (event_id, "1.50")
    ]
    quarantined_df = stg_user_events_invalid(raw_df).select(
        "user_id", "duration", "issue_type"
    )
    assert sorted_rows(quarantined_df) == [(f"{{ {extra}}}", "1e2", "other_issue")]
    expected = {
        string_id_json: True,
        string_id_json[:-1]: False,
        f"{string_id_json}]": False,
        string_id_json.replace("1.50", "\\x"): False,
    }
    assert evaluate(spark, json_text.is_json, expected) == expected


def test_integer_parsing_is_strict(spark):
    expected = {
        " +7 ": 7,
        "-2147483648": -(2**31),
        "000000000012": 12,
    } | dict.fromkeys(["2147483648", "1.0", "1e2", "", "-", "\t1", "1\n", "١", "1 2"])
    assert evaluate(spark, parsing.to_int, expected) == expected


def test_date_parsing_is_strict(spark):
    expected = {
        " 2024-02-29 ": date(2024, 2, 29),
        "0001-01-01": date.min,
    } | dict.fromkeys(
        ["2025-02-29", "2025", "2025-1-1", "2025-01-01T00:00:00", "0000-01-01", ""]
    )
    assert evaluate(spark, parsing.to_date, expected) == expected


def test_clock_time_drops_time_zone_and_truncates_to_microseconds(spark):
    expected = {
        "2025-03-09T02:30:00-05:00": datetime(2025, 3, 9, 2, 30),
        "1969-12-31T23:59:59.9999999Z": datetime(1969, 12, 31, 23, 59, 59, 999_999),
        "2025-03-09T24:00:00": None,
        "2025-03-09T02:30:00.5x": None,
        "2025-03-09T02:30:00Z+01:00": None,
    }
    assert evaluate(spark, parsing.to_clock_time, expected) == expected


def test_zone_offsets_are_parsed_as_minutes(spark):
    offsets = {"": 0, "Z": 0, ".5+02:00": 120, "-00:30": -30, "+0545": 345, "-03": -180}
    expected = {
        f"2025-03-09T02:30:00{zone}": minutes for zone, minutes in offsets.items()
    }
    assert evaluate(spark, parsing.zone_offset_minutes, expected) == expected


def test_utc_functions_ignore_session_time_zone(spark):
    timestamp = datetime(1969, 12, 31, 0, 45, 0, 1, tzinfo=UTC)
    for column_fn, expected in [
        (times.utc_clock_time, timestamp.replace(tzinfo=None)),
        (times.utc_date, timestamp.date()),
        (times.utc_hour, datetime(1969, 12, 31, tzinfo=UTC)),
    ]:
        assert evaluate(spark, column_fn, [timestamp], "timestamp") == {
            timestamp: expected
        }


def test_time_buckets_have_equal_width_around_epoch(spark):
    timestamps = [
        datetime(1970, 1, 1) + timedelta(minutes=10 * step) for step in range(-6, 6)
    ]
    buckets = evaluate(
        spark,
        lambda ts: times.time_bucket(ts, timedelta(minutes=30)),
        timestamps,
        "timestamp_ntz",
    )
    assert [buckets[ts] - buckets[timestamps[0]] for ts in timestamps] == [
        step // 3 for step in range(12)
    ]


def test_rates_round_half_up(spark):
    ratios_df = spark.range(401 * 400).selectExpr(
        "id % 401 AS part", "id div 401 + 1 AS whole"
    )
    rates_df = ratios_df.filter("part <= whole").select(
        "*", rounded_rate(col("part"), col("whole"))
    )
    for numerator, denominator, rate in sorted_rows(rates_df):
        assert rate == float(
            (Decimal(numerator) / denominator).quantize(Decimal("0.001"), ROUND_HALF_UP)
        )
