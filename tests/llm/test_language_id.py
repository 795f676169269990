import random
import string

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from listenlake.llm import queries
from listenlake.llm.language_id import (
    LanguageModel,
    identify_language,
    train_language_model,
)
from listenlake.llm.suffix_automaton import SEPARATOR, PhraseParser, suffix_automaton
from listenlake.sources.inputs import create_dataframe
from tests.llm.corpus import (
    SYLLABLES,
    make_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import sorted_rows

LABELLED_SCHEMA = "text string, lang string"


def reference_phrase_starts(training_text: bytes, stream: bytes) -> list[int]:
    starts, start = [], 0
    while start < len(stream):
        end = start + 1
        if stream[start] != SEPARATOR:
            starts.append(start)
            while end < len(stream) and stream[start : end + 1] in training_text:
                end += 1
        start = end
    return starts


@settings(database=None, deadline=None, max_examples=60)
@given(
    st.text("abc", max_size=80), st.text("abcd\xff", max_size=90), st.integers(1, 20)
)
@example("a" * 7, "a" * 90, 20)
@example("ab" * 400, "ab" * 45, 20)
def test_vectorized_parser_finds_greedy_longest_matches(
    training_text, pattern, repeats
):
    stream = pattern.encode("latin-1") * repeats
    parser = PhraseParser(suffix_automaton(training_text.encode()))
    start_mask = parser.phrase_starts(np.frombuffer(stream, np.uint8))
    assert np.flatnonzero(start_mask).tolist() == reference_phrase_starts(
        training_text.encode(), stream
    )


def test_parses_long_periodic_text_in_linear_time():
    parser = PhraseParser(suffix_automaton(b"aaa"))
    start_mask = parser.phrase_starts(np.full(3_000_000, ord("a"), np.uint8))
    assert start_mask.sum() == start_mask[::3].sum() == 1_000_000


def test_classifies_full_text_and_returns_undetermined_without_letters(spark):
    training_rows = [
        (generate_text(n, 60, language), language)
        for language in SYLLABLES
        for n in range(30)
    ]
    training_rows += [
        (None, "xx"),
        ("123", "yy"),
        ("unlabelled", None),
        *[training_rows[0]] * 500,
    ]
    model = train_language_model(
        create_dataframe(spark, training_rows, LABELLED_SCHEMA)
    )
    assert model.languages == ("de", "en", "ru")
    expected = {
        generate_text(99, 12, language).upper(): language for language in SYLLABLES
    } | {
        f"{generate_text(98, 2_000, 'en')} {generate_text(97, 200_000, 'de')}": "de",
        **dict.fromkeys([None, "", "12 + 3 ☃"], "und"),
    }
    documents_df = with_conflicting_columns(
        make_documents(spark, [*expected, *expected]), "best_language", "score"
    )
    predictions = sorted_rows(
        identify_language(documents_df, model).drop("text", "odd.name")
    )
    assert [language for *_, language in predictions] == 2 * list(expected.values())
    for _, passthrough_value, score, language in predictions:
        assert passthrough_value == "clutter"
        assert score == 0 if language == "und" else 0.9 < score <= 1
    assert identify_language(make_documents(spark, []), model).isEmpty()


def test_tie_selects_first_language_with_half_score(spark):
    model = LanguageModel(("aa", "bb"), (b"same text", b"same text"))
    assert sorted_rows(identify_language(make_documents(spark, ["text"]), model)) == [
        (0, "text", "aa", 0.5)
    ]


def test_incompressible_text_scores_zero(spark):
    training_rows = [(generate_text(n, 60, "en"), "en") for n in range(200)]
    training_rows += [(generate_text(n, 60, "de"), "de") for n in range(10)]
    model = train_language_model(
        create_dataframe(spark, training_rows, LABELLED_SCHEMA)
    )
    # Synthetic random noise.
    noise = "".join(random.Random(0).choices(string.ascii_lowercase + " ", k=2_000))
    texts = [
        generate_text(999, 80, "ru"),
        noise,
        generate_text(999, 80, "en"),
        generate_text(999, 80, "de"),
    ]
    predictions = sorted_rows(
        identify_language(make_documents(spark, texts), model).drop("text")
    )
    assert [round(score, 2) for *_, score in predictions] == [0, 0, 1, 1]
    assert {language for _, language, _ in predictions} == {"de", "en"}


def test_empty_training_set_predicts_undetermined(spark):
    model = train_language_model(create_dataframe(spark, [], LABELLED_SCHEMA))
    assert sorted_rows(identify_language(make_documents(spark, ["text"]), model)) == [
        (0, "text", "und", 0.0)
    ]


def test_training_enforces_model_size_and_language_limits(spark):
    labelled_df = create_dataframe(
        spark, [(generate_text(n), str(n % 4)) for n in range(40)], LABELLED_SCHEMA
    )
    assert [
        len(text) for text in train_language_model(labelled_df, model_bytes=2_000).texts
    ] == 4 * [500]
    with pytest.raises(ValueError, match="more than 3 languages"):
        train_language_model(labelled_df, excerpts=2, max_languages=3)


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    ground_truth_df = queries.read_table(spark, sample_dir, "documents")
    held_out_df = (
        queries.document_languages(spark, sample_dir)
        .filter("held_out")
        .join(ground_truth_df, "doc_id")
    )
    assert held_out_df.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.97
