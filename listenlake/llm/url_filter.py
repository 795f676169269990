"""URL filtering based on explicit rules and a tree of path templates learned from labels.

Each host's paths form a tree that is generalised level by level: variable segments become `*`, and
sibling branches with a similar bad-label rate are merged along with their subtrees. A template is
blocked if nearly all its labels are bad, so a few labelled pages determine the verdict for their
unlabelled siblings.

The tree is built from counts per path shape, using aggregations and joins that Spark can
distribute. No task has to hold an entire host, and only DataFrame functions are used.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    get,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    split,
    sqrt,
    struct,
    translate,
    try_divide,
    when,
)

from listenlake.llm.columns import null_to_empty
from listenlake.operators.joins import lookup
from listenlake.sources.scratch import MaterializationScope, materialize

WILDCARD = "*"
_HOST_AND_PATH = r"://([^/?#]*+)([^?#]*+)"
# Hashes, UUIDs and numbers are treated as variable at any position in the path.
_IDENTIFIER = r"[0-9a-fA-F-]{16,}+|[0-9]++"
_NODE_KEYS = ("host", "template")
_COUNT_COLUMNS = ("urls", "labelled", "bad")


class UrlRule(NamedTuple):
    """An allow or block rule for the prefix `path` on `host` and all its subdomains."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


@dataclass(frozen=True)
class TreeSettings:
    """Thresholds for generalising, merging and blocking branches of the template tree.

    A segment with fewer than `min_support` URLs is variable if its parent has at least
    `min_variants` such segments. Branches with at least `min_labels` labels are merged if their
    bad-label rates are within `max_z` standard errors. A template's purity is its bad-label rate
    smoothed with `prior_labels` pseudo-counts, half of them bad; it is blocked at or above
    `max_purity`. Depth is capped at `levels`, and the last level treats the rest of the path as
    one segment.
    """

    levels: int = 6
    min_support: int = 3
    min_variants: int = 5
    min_labels: int = 5
    max_z: float = 1.96
    prior_labels: float = 4.0
    max_purity: float = 0.8


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the host (ASCII-lowercased) and path; both empty if `url` is null or lacks `://`."""
    host, path = (
        regexp_extract(null_to_empty(url), _HOST_AND_PATH, group) for group in (1, 2)
    )
    return translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def longest_matching_rule(
    host: Column, path: Column, rules: Sequence[UrlRule]
) -> Column:
    """Return the `rule` and `verdict` of the longest match, or null. Ties resolve to `block`."""
    matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules, key=lambda r: (len(r.host + r.path), r.verdict), reverse=True
        )
    ]
    return coalesce(*matches, lit(None).cast("struct<rule:string, verdict:string>"))


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    bad: Column | None = None,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Classify each `url` as `allow` or `block`.

    Returns `page_id`, `host`, `path`, `rule`, `verdict`, `template` and `purity`. The verdict comes
    from the longest matching rule, falling back to the template. `bad` labels pages as bad (true),
    good (false) or unlabelled (null); an unlabelled page takes its label from its matching rule, if
    any. Templates without labels are allowed. URLs that are null or lack `://` share the empty host
    and path. Duplicate rows are all counted and returned.
    """
    host, path = parse_host_and_path(col("url"))
    label = lit(None) if bad is None else bad
    urls = (
        pages.select("page_id", host, path, label.cast("boolean"))
        .toDF("page_id", "host", "path", "label")
        .withColumn("fit", longest_matching_rule(col("host"), col("path"), rules))
        .withColumn("label", coalesce("label", col("fit.verdict") == "block"))
        .withColumn("shape", regexp_replace("path", _IDENTIFIER, WILDCARD))
    )
    template_verdict = when(col("purity") >= settings.max_purity, "block").otherwise(
        "allow"
    )
    verdict = coalesce("fit.verdict", template_verdict).alias("verdict")
    scored = lookup(urls, learn_templates(urls, settings), ["host", "shape"])
    return scored.select(
        "page_id", "host", "path", "fit.rule", verdict, "template", "purity"
    )


def learn_templates(urls: DataFrame, settings: TreeSettings) -> DataFrame:
    """Learn the `template` and `purity` of each `host` and path `shape` from the `label` column."""
    shapes = urls.groupBy("host", "shape").agg(
        count("*").alias("urls"),
        count("label").alias("labelled"),
        count_if("label").alias("bad"),
    )
    segments = split("shape", "/", settings.levels + 1)
    with MaterializationScope() as scope:
        paths = scope.keep(shapes.withColumn("template", lit("")))
        max_depth = paths.agg(F.max(size(segments))).first()[0] or 0
        for level in range(1, max_depth):
            extended = _extend_templates(
                paths.withColumn("segment", get(segments, level)), settings
            )
            paths = scope.advance(paths, extended)
        prior = settings.prior_labels
        purity = (F.sum("bad") + prior / 2) / (F.sum("labelled") + prior)
        templates = paths.groupBy(*_NODE_KEYS).agg(purity.alias("purity"))
        return materialize(lookup(paths, templates, _NODE_KEYS).drop(*_COUNT_COLUMNS))


def _extend_templates(paths: DataFrame, settings: TreeSettings) -> DataFrame:
    """Extend each path's template with the branch that its next `segment` maps to."""
    children = _sum_counts_by_child(paths.filter(col("segment").isNotNull()), "segment")
    generalised = _with_wildcards(children, settings)
    merges = _merge_similar_branches(
        _sum_counts_by_child(generalised, "branch"), settings
    )
    merged = lookup(generalised, merges, [*_NODE_KEYS, "branch"])
    steps = merged.select(
        *_NODE_KEYS, "segment", coalesce("leader", "branch").alias("step")
    )
    extended = concat_ws("/", "template", "step").alias("template")
    return lookup(paths, steps, [*_NODE_KEYS, "segment"]).select(
        "host", "shape", *_COUNT_COLUMNS, extended
    )


def _sum_counts_by_child(df: DataFrame, child_col: str) -> DataFrame:
    return df.groupBy(*_NODE_KEYS, child_col).agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )


def _with_wildcards(children: DataFrame, settings: TreeSettings) -> DataFrame:
    is_rare = col("urls") < settings.min_support
    variant_counts = children.groupBy(*_NODE_KEYS).agg(
        count_if(is_rare).alias("variants")
    )
    is_variable = is_rare & (col("variants") >= settings.min_variants)
    branch = when(is_variable, WILDCARD).otherwise(col("segment"))
    return lookup(children, variant_counts, _NODE_KEYS).withColumn("branch", branch)


def _merge_similar_branches(branches: DataFrame, settings: TreeSettings) -> DataFrame:
    """Map each mergeable branch to the `leader` branch it is merged into.

    To avoid pairwise comparisons, siblings are bucketed into five bands by bad-label rate. Each is
    compared with the branch that has the most labels in its band, using a two-proportion z-test.
    """
    bad_rate = col("bad") / col("labelled")
    eligible = branches.filter(col("labelled") >= max(settings.min_labels, 1))
    banded = eligible.withColumn(
        "band", F.round(try_divide(4 * col("bad"), "labelled"))
    )
    leaders = banded.groupBy(*_NODE_KEYS, "band").agg(
        F.max(struct("labelled", "bad", "branch")).alias("best")
    )
    n_branch = col("labelled")
    n_leader = col("best.labelled")
    pooled_rate = (col("bad") + col("best.bad")) / (n_branch + n_leader)
    std_error = sqrt(pooled_rate * (1 - pooled_rate) * (1 / n_branch + 1 / n_leader))
    is_similar = (
        F.abs(bad_rate - col("best.bad") / n_leader) <= settings.max_z * std_error
    )
    leader = when(is_similar, col("best.branch")).alias("leader")
    return lookup(banded, leaders, [*_NODE_KEYS, "band"]).select(
        *_NODE_KEYS, "branch", leader
    )
