"""Test that group fingerprints differ if and only if the groups' rows differ."""

from listenlake.operators.comparison import compute_group_fingerprints, row_digest
from listenlake.sources.inputs import create_dataframe


def test_fingerprints_ignore_row_order_but_not_duplicates_or_null_position(spark):
    row_a, row_b = ("x", None), (None, "x")
    groups = [
        [row_a, row_b],
        [row_b, row_a],
        [row_a, row_a],
        [row_b, row_b],
        [row_a],
        [("x", "")],
    ]
    rows = [(group_id, *row) for group_id, group in enumerate(groups) for row in group]
    df = create_dataframe(spark, rows, "number int, a string, `b c` string")
    result_df = compute_group_fingerprints(
        df.select("number", row_digest(["a", "b c"])), ["number"]
    )
    fingerprints = [row.fingerprint for row in sorted(result_df.collect())]
    assert fingerprints[0] == fingerprints[1]
    assert len(set(fingerprints)) == 5
