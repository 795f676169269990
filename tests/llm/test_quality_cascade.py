import random
import re
from collections import Counter

from pyspark.sql.functions import col, raise_error

from listenlake.llm import queries
from listenlake.llm.quality_cascade import (
    REPETITIVE,
    RULES,
    TOO_SHORT,
    QualityRule,
    min_value_rule,
    first_failing_rule,
    profile_rules,
    apply_quality_rules,
)
from tests.llm.corpus import (
    make_documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import sorted_rows


def reference_signals(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated_positions = {
        n + offset
        for n, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    symbols = re.findall(r"[#*$%&|<>]", text or "")
    return (
        len(words),
        sum(map(len, words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_signals_match_python_reference(spark):
    rng = random.Random(3)
    fragments = [
        "a",
        "b",
        "ab",
        "📺",
        "#",
        "\u00a0",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\x0b",
    ]
    texts = [
        None,
        "",
        "\n\n",
        "a a a",
        "a a a a",
        "a b\na b\n \n \na b ",
        "x " * 100_000,
    ]
    texts += [
        generate_text(1, 60_000),
        *("".join(rng.choices(fragments, k=n)) for n in range(300)),
    ]
    result_df = apply_quality_rules(
        make_documents(spark, texts), [TOO_SHORT], queries.REPORTED_SIGNALS
    )
    assert sorted_rows(result_df.select("doc_id", *queries.REPORTED_SIGNALS)) == [
        (doc_id, *reference_signals(text)) for doc_id, text in enumerate(texts)
    ]


def test_each_rule_rejects_matching_low_quality_text(spark):
    clean_text = generate_text(1, 200)
    words = clean_text.split()
    expected_reasons = {
        clean_text: None,
        None: "too_short",
        "": "too_short",
        generate_text(2, 49): "too_short",
        generate_text(2, 50): None,
        f"{clean_text} {clean_text}": "repetitive",
        " | ".join(words): "symbol_heavy",
        "\nmenu\n".join(
            f"{word}x {word}y" for word in sorted(set(words))
        ): "repeated_lines",
        " ".join(word * 5 for word in words): "run_on_words",
        " ".join(chr(0x4E00 + offset) for offset in range(99)): "scattered_letters",
        clean_text.upper(): "shouting",
        " ".join(map(str, range(1000, 1100))): "mostly_digits",
    }
    assert {rule.name for rule in RULES} < set(expected_reasons.values())
    documents = with_conflicting_columns(
        make_documents(spark, [*expected_reasons, clean_text]),
        "verdict",
        "kept",
        "n_words",
    )
    result_df = apply_quality_rules(documents)
    assert result_df.columns == [*documents.columns, "rejected_by"]
    assert sorted_rows(
        result_df.select("doc_id", "rejected_by", "kept", "verdict")
    ) == [
        (doc_id, reason, reason is None, "clutter")
        for doc_id, reason in enumerate([*expected_reasons.values(), None])
    ]


def test_profiling_orders_cheap_selective_rules_first(spark):
    documents = make_documents(
        spark, [generate_text(n, 3_000 if n % 2 else 2_000) for n in range(60)]
    )
    selective_rule = min_value_rule("selective", "n_words", 2_500)
    first, second = profile_rules(documents, [REPETITIVE, selective_rule])
    assert (first.rule, first.rejected) == (selective_rule, 0.5)
    assert second.nanoseconds > first.nanoseconds


def test_rule_evaluation_short_circuits_on_first_rejection(spark):
    raising_rule = QualityRule(
        "failing", lambda signals: raise_error("evaluated").isNull()
    )
    reason = first_failing_rule([TOO_SHORT, raising_rule], {"n_words": col("id")})
    assert sorted_rows(spark.range(2).select(reason)) == [
        ("too_short",),
        ("too_short",),
    ]


def test_handles_empty_input_and_empty_rule_list(spark):
    assert apply_quality_rules(make_documents(spark, [])).isEmpty()
    assert sorted_rows(
        apply_quality_rules(make_documents(spark, [None]), rules=[]).select("kept")
    ) == [(True,)]


def test_sample_verdicts_match_labels_without_python_udfs_or_shuffle(
    spark, sample_dir, capsys
):
    result_df = queries.document_quality(spark, sample_dir)
    result_df.explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)
    labels = dict(
        sorted_rows(
            queries.read_table(spark, sample_dir, "labels").select("doc_id", "quality")
        )
    )
    verdicts = sorted_rows(result_df.select("doc_id", "base_failed", "kept"))
    assert not any(base_failed and is_kept for _, base_failed, is_kept in verdicts)
    matches = [
        is_kept == labels[n]
        for n, base_failed, is_kept in verdicts
        if n in labels and not base_failed
    ]
    assert sum(matches) > 0.99 * len(matches)
