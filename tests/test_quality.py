import re
from datetime import date, timedelta

import pytest

from listenlake.models.marts import fact_user_events
from listenlake.models.staging import parse_events, stg_user_events
from listenlake.quality import checks, queries
from listenlake.quality.audits import (
    check_invalid_row_share,
    load_reconciliation,
    unaccepted_event_types,
)
from listenlake.quality.monitoring import CheckHistory
from listenlake.quality.suite import UNIQUE_EVENTS, ChecksFailedError
from listenlake.sources.inputs import create_dataframe
from tests.support import LOADED_AT, make_payload, make_raw_events, sorted_rows


@pytest.mark.parametrize(
    ("check", "failures"),
    [
        (checks.NotNull("child", "The Id"), 2),
        (checks.Unique("child", "The Id"), 2),
        (checks.Unique("child", "size"), 0),
        (checks.AcceptedValues("child", "The Id", ("a", "it's \\")), 2),
        (checks.AcceptedRange("child", "size", minimum=2), 1),
        (checks.AcceptedRange("child", "size", 2, 6, inclusive=False), 4),
        (checks.Relationships("child", "The Id", "parent", "id"), 3),
    ],
)
def test_report_counts_failing_rows(spark, check, failures):
    ids = ["a", "a", "a", "A", "", "", None, None]
    sizes = [*range(1, 8), None]
    models = {
        "child": create_dataframe(
            spark, zip(ids, sizes, strict=True), "`The Id` string, size int"
        ),
        "parent": create_dataframe(
            spark, [("a",), ("a",), ("z",), (None,)], "id string"
        ),
    }
    assert sorted_rows(checks.check_report(models, [check])) == [
        ("child", check.column, check.name, failures, "fail" if failures else "pass")
    ]
    assert check.failing_rows(models).count() == failures


def test_grouped_unique_check_reports_same_failure_counts(spark):
    ids = ["a", "a", "a", "b", "", "", None, None]
    models = {"child": create_dataframe(spark, zip(ids), "`The Id` string")}
    unique = checks.Unique("child", "The Id")
    not_null = checks.NotNull("child", "The Id")
    report = checks.check_report(models, [unique, not_null], grouped=[unique])
    assert sorted_rows(report.select("check_name", "failures")) == [
        ("not_null", 2),
        ("unique", 2),
    ]


def test_unique_check_on_unmaterialized_fact_shuffles_event_ids_once(spark, capsys):
    fact = fact_user_events(
        stg_user_events(
            make_raw_events(spark, [make_payload(), make_payload(user="other")])
        )
    )
    checks.check_report(
        {"fact_user_events": fact}, [UNIQUE_EVENTS], [UNIQUE_EVENTS]
    ).explain()
    plan = capsys.readouterr().out
    assert "Window" in plan
    assert len(re.findall(r"(?i)Exchange hashpartitioning\(event.id", plan)) == 1


def test_invalid_row_share_check_passes_at_exact_threshold(spark):
    payloads = (
        [make_payload(user=None)] * 29
        + [make_payload(kind=None)] * 30
        + [make_payload()] * 41
    )
    outcome = check_invalid_row_share(
        parse_events(make_raw_events(spark, payloads)), max_share=0.29
    )
    assert [row.issue_type for row in outcome.failed] == ["missing_event_type"]


def test_reconciliation_attributes_duplicate_to_later_file(spark):
    next_day = LOADED_AT + timedelta(days=1)
    first_load = make_raw_events(
        spark, [make_payload(), make_payload(kind=None)], LOADED_AT, "b"
    )
    second_load = make_raw_events(
        spark, [make_payload(), make_payload(user="v")], next_day, "a"
    )
    assert sorted_rows(
        load_reconciliation(parse_events(first_load.union(second_load)))
    ) == [
        ("a", 2, 0, 1, 1, next_day, next_day),
        ("b", 2, 1, 0, 1, LOADED_AT, LOADED_AT),
    ]


def test_unaccepted_event_types_preserve_raw_values(spark):
    parsed = parse_events(
        make_raw_events(spark, ['{"event_type":1.50}', '{"event_type":1.5}', "{}"])
    )
    assert sorted_rows(unaccepted_event_types(parsed).select("value")) == [
        ("1.5",),
        ("1.50",),
    ]


def test_invalid_row_gate_raises_in_strict_mode(spark, awkward_dir):
    with pytest.raises(ChecksFailedError, match="invalid_event_type"):
        queries.invalid_row_gate(spark, awkward_dir, strict=True)


def test_check_rerun_overwrites_only_its_run_date(spark, folder):
    history = CheckHistory(folder)
    for day, failures in [(1, 5), (2, 9), (1, 2)]:
        report = create_dataframe(
            spark, [("m", "c", "unique", failures, "fail")], checks.CHECK_REPORT_SCHEMA
        )
        history.record(date(2025, 5, day), report)
    assert sorted_rows(
        history.read().select("run_date", "failures", "failures_change")
    ) == [
        (date(2025, 5, 1), 2, None),
        (date(2025, 5, 2), 9, 7),
    ]
