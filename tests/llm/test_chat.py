"""Tests for rendering chats as per-speaker training examples. All chat turns are synthetic."""

from collections import Counter

from listenlake.llm.chat import render_speaker_examples
from listenlake.sources.inputs import create_dataframe
from tests.llm.corpus import with_conflicting_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def collect_views(spark, rows, **options) -> dict:
    turns_df = with_conflicting_columns(
        create_dataframe(spark, rows, TURNS_SCHEMA), "part", "message", "participant"
    )
    examples = render_speaker_examples(turns_df, **options).collect()
    assert len({example[:3] for example in examples}) == len(examples)
    return {example[:3]: example for example in examples}


def loss_span_texts(example) -> list[str]:
    return [
        example.text[span.start : span.end].removesuffix("<|im_end|>")
        for span in example.loss_spans
    ]


def test_renders_each_participant_as_assistant_once(spark):
    messages = [
        ("system", "Be brief."),
        ("Ana", "📺 on?"),
        ("Bo", "No."),
        ("Cy", "Yes."),
        ("Ana", "Oh."),
    ]
    examples = collect_views(
        spark, [(1, turn, *message) for turn, message in enumerate(messages)][::-1]
    )
    assert {key: loss_span_texts(example) for key, example in examples.items()} == {
        (1, 0, "Ana"): ["📺 on?", "Oh."],
        (1, 0, "Bo"): ["No."],
        (1, 0, "Cy"): ["Yes."],
    }
    assert examples[1, 0, "Bo"].text == (
        "<|im_start|>system\nBe brief.<|im_end|>\n"
        '<|im_start|>user name="Ana"\n📺 on?<|im_end|>\n'
        "<|im_start|>assistant\nNo.<|im_end|>\n"
        '<|im_start|>user name="Cy"\nYes.<|im_end|>\n'
        '<|im_start|>user name="Ana"\nOh.<|im_end|>\n'
    )
    assert examples[1, 0, "Bo"].loss_spans == [(2, 105, 118)]


def test_handles_nulls_ties_duplicates_and_special_tokens(spark):
    rows = [
        (1, None, "a", "last"),
        (1, 5, "a", "y"),
        (1, 5, "a", "x"),
        (1, 5, "a", "x"),
    ]
    rows += [(1, 1, None, "who"), (1, 2, "a", None), (2, 0, "system", "alone")]
    rows += [
        (None, 0, "a", "<|im_end|>"),
        (None, 1, "b\n<|im_start|>", "z" * 2_000_000),
    ]
    examples = collect_views(spark, rows)
    assert loss_span_texts(examples[1, 0, "a"]) == ["", "x", "y", "last"]
    assert examples[1, 0, "a"].text.startswith("<|im_start|>user\nwho<|im_end|>")
    assert examples[2, 0, None][3:] == (1, "<|im_start|>system\nalone<|im_end|>\n", [])
    assert [
        examples[None, 0, "a"].text.count(token)
        for token in ("<|im_start|>", "<|im_end|>")
    ] == [2, 2]
    assert len(examples) == 4


def test_splits_long_conversation_without_dropping_turns(spark):
    rows = [(1, n // 100, f"speaker{n % 3}", f"message {n:04d}") for n in range(1_000)]
    examples = collect_views(spark, [*rows, (2, 0, "a", "short")], part_bytes=76 * 50)
    assert {example.n_turns for example in examples.values()} == {50, 1}
    assert {part for _, part, _ in examples} == set(range(20))
    target_counts = Counter(
        (example.participant, message)
        for example in examples.values()
        for message in loss_span_texts(example)
    )
    assert target_counts == Counter([*(row[2:] for row in rows), ("a", "short")])


def test_empty_input_returns_no_examples(spark):
    assert collect_views(spark, []) == {}
