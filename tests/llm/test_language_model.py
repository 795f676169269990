import math
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from listenlake.llm import hidden_markov
from listenlake.llm.hidden_markov import (
    SYMBOL_DTYPE,
    Hmm,
    baum_welch,
    expected_counts,
    log10_likelihoods,
)
from listenlake.llm.language_model import score_texts
from listenlake.llm.workers import prepare_workers
from listenlake.sources.inputs import create_dataframe
from tests.llm.corpus import (
    SYLLABLES,
    make_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import sorted_rows

SEQUENCES = [[0, 1], [2], [3, 3, 0, 1, 2], [1, 0], [2, 2, 2]]


@pytest.fixture(params=[1, 2, 1_024])
def model(request, monkeypatch):
    """Return a small HMM, parametrized over the chunk size used to split sequences."""
    monkeypatch.setattr(hidden_markov, "PIECE_SYMBOLS", request.param)
    dirichlet = np.random.default_rng(5).dirichlet
    return Hmm(
        dirichlet(np.ones(3)), dirichlet(np.ones(3), 3), dirichlet(np.ones(4), 3).T
    )


def pack_sequences(sequences) -> pa.Array:
    return pa.array(
        [np.array(sequence, SYMBOL_DTYPE).tobytes() for sequence in sequences]
    )


def path_probabilities(model: Hmm, sequence: list[int]) -> dict[tuple, float]:
    return {
        path: model.start[path[0]]
        * math.prod(model.transition[state_pair] for state_pair in pairwise(path))
        * model.emission[sequence, path].prod()
        for path in product(range(len(model.start)), repeat=len(sequence))
    }


def test_likelihood_is_the_sum_over_all_paths(model):
    expected = [
        math.log10(sum(path_probabilities(model, sequence).values()))
        for sequence in SEQUENCES
    ]
    assert log10_likelihoods(model, pack_sequences(SEQUENCES)) == pytest.approx(
        expected
    )


def test_expected_counts_are_weighted_by_path_posterior(model):
    expected = Hmm(*map(np.zeros_like, model))
    for sequence in SEQUENCES:
        paths = path_probabilities(model, sequence)
        for path, probability in paths.items():
            weight = probability / sum(paths.values())
            expected.start[path[0]] += weight
            np.add.at(expected.emission, (sequence, path), weight)
            for state_pair in pairwise(path):
                expected.transition[state_pair] += weight
    assert np.vstack(
        expected_counts(model, pack_sequences(SEQUENCES))
    ) == pytest.approx(np.vstack(expected))


def test_scaling_prevents_underflow_on_long_sequences(model):
    uniform_model = model._replace(emission=np.full((10, 3), 0.1))
    assert log10_likelihoods(
        uniform_model, pack_sequences([[7] * 20_000])
    ) == pytest.approx([-20_000])


def test_training_improves_likelihood_regardless_of_partitioning(spark):
    prepare_workers(spark)
    sequences = pack_sequences([[n % 2] * (5 + n) for n in range(20)])
    df = spark.createDataFrame(pa.table({"symbols": sequences}))
    single_partition, multi_partition = (
        baum_welch(df.repartition(n), np.ones(2), 2, iterations=3) for n in (1, 4)
    )
    assert np.vstack(single_partition) == pytest.approx(np.vstack(multi_partition))
    untrained = baum_welch(df, np.ones(2), 2, iterations=0)
    assert (
        log10_likelihoods(single_partition, sequences).sum()
        > log10_likelihoods(untrained, sequences).sum() / 2
    )


def test_scores_use_full_vocabulary_and_outperform_unigram_baseline(spark):
    texts = [
        generate_text(n, 150, language) for n in range(40) for language in SYLLABLES
    ]
    texts += [
        None,
        "",
        " \t",
        "ÄB äb AB ab\u00a0ab \x1c",
        "w" * 500,
        "w" * 500,
        generate_text(77, 30_000),
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, "no id")]
    tokens = [[*(text or "").encode().lower().split(), "end"] for _, text in rows]
    held_out = [doc_id is not None and doc_id % 7 == 2 for doc_id, _ in rows]
    counts = Counter(
        word
        for doc_tokens, is_held_out in zip(tokens, held_out, strict=True)
        if not is_held_out
        for word in doc_tokens
    )
    total = counts.total() + len(counts) + 1

    documents = create_dataframe(spark, rows, "doc_id long, text string")
    documents = with_conflicting_columns(documents, "held_out", "row", "word", "score")
    low_limit_scores, high_limit_scores = (
        sorted_rows(
            score_texts(
                documents,
                col("doc_id") % 7 == 2,
                word_symbols=50,
                broadcast_words=limit,
            )
        )
        for limit in (50, 10**6)
    )
    expected = {
        doc_id: (
            *(
                is_held_out,
                len(doc_tokens),
                sum(word in counts for word in doc_tokens),
                counts.total(),
            ),
            pytest.approx(
                sum(math.log10((counts[word] + 1) / total) for word in doc_tokens)
            ),
        )
        for (doc_id, _), doc_tokens, is_held_out in zip(
            rows, tokens, held_out, strict=True
        )
    }
    assert len(low_limit_scores) == len(rows)
    for scores in (low_limit_scores, high_limit_scores):
        assert {row[0]: row[1:6] for row in scores} == expected
    assert [row[6] for row in low_limit_scores] == pytest.approx(
        [row[6] for row in high_limit_scores]
    )
    assert (
        sum(
            score - baseline
            for _, is_held_out, *_, baseline, score in low_limit_scores
            if is_held_out
        )
        > 100
    )


@pytest.mark.parametrize("texts", [[], ["a b"]])
def test_all_tokens_are_out_of_vocabulary_without_training_data(spark, texts):
    scores = sorted_rows(
        score_texts(make_documents(spark, texts), lit(True), iterations=1)
    )
    assert [row[:6] for row in scores] == [(0, True, 3, 0, 0, 0.0) for _ in texts]
    assert all(-20 < row[6] < 0 for row in scores)
