import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from listenlake.llm import near_duplicates
from listenlake.llm.near_duplicates import drop_near_duplicates, find_duplicate_clusters
from listenlake.llm.order_minhash import (
    SimilarityConfig,
    hash_words,
    lower_words,
    pairwise_intersection_sizes,
    within_edit_distance,
)
from listenlake.sources.inputs import create_dataframe
from tests.llm.corpus import (
    replace_words,
    make_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import sorted_rows

SEQUENCE_STRATEGY = st.lists(st.integers(2, 5), max_size=25)


def edit_distance(left: list, right: list) -> int:
    row = list(range(len(right) + 1))
    for i, left_token in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_token in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_token != right_token),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def reference_classes(texts: list[str | None]) -> list[int]:
    words = [(text or "").lower().split() for text in texts]
    shingles = [
        {tuple(doc_words[n : n + 5]) for n in range(max(len(doc_words) - 4, 1))}
        for doc_words in words
    ]
    cluster_ids = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if cluster_ids[i] == cluster_ids[j]:
            continue
        if 5 * len(shingles[i] & shingles[j]) < 4 * len(shingles[i] | shingles[j]):
            continue
        if 5 * edit_distance(words[i], words[j]) <= max(len(words[i]), len(words[j])):
            min_id, max_id = sorted((cluster_ids[i], cluster_ids[j]))
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return cluster_ids


def signature_similarity(left: str, right: str) -> float:
    config = SimilarityConfig(sketches=1_000)
    left_sketch, right_sketch = (
        config.sketch(hash_words(lower_words(text))) for text in (left, right)
    )
    return np.mean(left_sketch == right_sketch)


@settings(database=None, deadline=None, max_examples=400)
@given(SEQUENCE_STRATEGY, SEQUENCE_STRATEGY, st.integers(-1, 1))
def test_banded_edit_distance_matches_reference(left, right, limit_offset):
    distance = edit_distance(left, right)
    limit = max(distance + limit_offset, 0)
    assert within_edit_distance(np.array(left, "u8"), np.array(right, "u8"), limit) == (
        distance <= limit
    )


def test_band_widens_up_to_distance_limit():
    words = np.arange(2, 5_000, dtype="u8")
    edited = np.where(words % 10 == 0, words + 10_000, words)[:-300]
    assert [
        within_edit_distance(words, edited, limit) for limit in (768, 769, 999)
    ] == [False, True, True]


def test_sketches_are_sensitive_to_order_and_repetition():
    first = generate_text(1, 400)
    second = generate_text(2, 400)
    text = f"{first} {second}"
    assert signature_similarity(text, replace_words(text, 100)) > 0.9
    assert signature_similarity(text, f"{second} {first}") < 0.2
    assert signature_similarity(text, f"{text} {text} {text}") < 0.1


def test_pairwise_intersection_sizes_within_block():
    sets = [np.array(hashes, "u8") for hashes in ([1, 2, 3], [2, 3, 4], [9], [3])]
    assert np.triu(pairwise_intersection_sizes(sets), 1).tolist() == [
        [0, 2, 0, 1],
        [0, 0, 0, 1],
        [0] * 4,
        [0] * 4,
    ]


@pytest.mark.parametrize("block_texts", [4, 512])
def test_clusters_match_brute_force_reference(spark, monkeypatch, block_texts):
    rng = random.Random(4)
    base = generate_text(1, 100)
    passage = generate_text(2, 70)
    omitted_base = generate_text(3, 120)
    chain = [
        " ".join(generate_text(4, 200).split()[start : start + 100])
        for start in range(0, 70, 7)
    ]
    texts = [
        base,
        base.upper(),
        f" {base}\n",
        None,
        "",
        " ",
        "two words",
        "two words",
        "two",
    ]
    texts += [
        replace_words(base, *rng.sample(range(100), 1 + n % 3)) for n in range(30)
    ]
    # The base text of these variants is omitted, so only some are similar enough to cluster.
    texts += [
        replace_words(omitted_base, *rng.sample(range(0, 120, 12), 2))
        for _ in range(14)
    ]
    texts += [f"{passage} {generate_text(100 + n, 5 + n)}" for n in range(40)]
    texts += [
        *chain,
        f"{generate_text(5, 60)} {generate_text(6, 60)}",
        f"{generate_text(6, 60)} {generate_text(5, 60)}",
    ]
    rng.shuffle(texts)
    monkeypatch.setattr(near_duplicates, "BROADCAST_IDS", block_texts)
    clusters = find_duplicate_clusters(
        make_documents(spark, texts), block_texts=block_texts
    )
    assert sorted_rows(clusters) == [
        (n, cluster_id, n == cluster_id)
        for n, cluster_id in enumerate(reference_classes(texts))
    ]


def test_compares_long_texts_in_full_and_removes_duplicate_rows(spark):
    long_text = generate_text(1, 100_000)
    same_prefix_text = f"{long_text[: len(long_text) // 2]} {generate_text(2, 50_000)}"
    rows = [
        (5, long_text),
        (-7, replace_words(long_text, *range(0, 100_000, 5_000))),
        (8, same_prefix_text),
    ]
    rows += [(None, "a"), (None, "a"), (1, "b"), (1, "b"), (2, "b"), (2, "b")]
    documents = create_dataframe(spark, rows, "doc_id long, text string")
    documents = with_conflicting_columns(
        documents, "listed", "class_id", "kept", "bucket"
    )
    deduplicated = drop_near_duplicates(documents)
    assert deduplicated.columns == documents.columns
    assert [doc_id for (doc_id,) in sorted_rows(deduplicated.select("doc_id"))] == [
        None,
        -7,
        1,
        8,
    ]


def test_deduplicates_rows_with_null_or_non_unique_ids(spark):
    first, second, third, fourth = (generate_text(seed, 200) for seed in range(4))
    rows = [(1, first, "b"), (1, first, "a"), (None, replace_words(first, 9), "copy")]
    rows += [(None, second, "nameless"), (None, replace_words(second, 9), "nameless")]
    rows += [(2, third, "one text"), (2, fourth, "another text")]
    documents = create_dataframe(spark, rows, "doc_id long, text string, source string")
    deduplicated = drop_near_duplicates(
        documents.withColumn("unordered", expr("map('key', 1)"))
    )
    assert sorted_rows(deduplicated.select("doc_id", "source")) == [
        (None, "nameless"),
        (1, "a"),
        (2, "another text"),
        (2, "one text"),
    ]


def test_empty_input_produces_no_clusters(spark):
    assert find_duplicate_clusters(make_documents(spark, [])).isEmpty()
