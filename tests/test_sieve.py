"""Test prefiltering large tables by key before a shuffle."""

from listenlake.operators import joins
from listenlake.sources.keyed_table import KeyedTable
from tests.support import sorted_rows


def test_prefilter_has_no_false_negatives_even_when_saturated(spark, monkeypatch):
    df = spark.range(20_000).selectExpr("nullif(id, 0) AS id")
    keys = df.filter("id % 20 = 0 OR id IS NULL")
    expected = set(sorted_rows(keys))
    actual = sorted_rows(joins.sieve(df, keys, 1_000))
    assert expected <= set(actual)
    assert len(set(actual)) == len(actual) < 1_500
    monkeypatch.setattr(joins, "BROADCAST_KEYS", 2)
    assert expected <= set(sorted_rows(joins.sieve(df, keys, 1_000)))


def test_read_with_many_keys_of_narrower_type_returns_exact_matches(spark, folder):
    table = KeyedTable(folder, "key bigint, value bigint", ["key"], buckets=2)
    stored = spark.range(30_000).selectExpr("nullif(id, 0) AS key", "id AS value")
    table.replace(stored)
    expected = stored.filter("value % 2 = 0")
    assert sorted_rows(
        table.read(matching=expected.selectExpr("int(key) AS key"))
    ) == sorted_rows(expected)
