"""Per-document text quality signals, as column expressions that need no shuffle.

Each signal takes at most O(n log n) time for a text of n words.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from listenlake.functions.common import bind
from listenlake.llm.columns import WORD_PATTERN

SYMBOL = r"[#*$%&|<>]"
WINDOW_WORDS = 3
_POSITION_BITS = 31


def text_signals(text: Column, words: Column) -> dict[str, Column]:
    """Return the signals of a non-null text, keyed by name. `words` must be cheap to evaluate."""
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit(SYMBOL)),
        "n_dup_lines": _count_duplicate_lines(text),
        "n_repeat_words": _count_words_in_repeated_ngrams(words),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_digits": regexp_count(text, lit("[0-9]")),
    }
    return {name: count.cast("long") for name, count in counts.items()}


def _count_duplicate_lines(text: Column) -> Column:
    """Count the lines that contain a word and duplicate an earlier line."""
    sorted_lines = sort_array(
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    )
    return bind(
        sorted_lines,
        lambda lines: size(F.filter(lines, lambda x, i: x == get(lines, i - 1))),
    )


def _count_words_in_repeated_ngrams(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    Sorting integers is much cheaper than sorting strings, so hashes select the candidate n-grams
    and only those candidates are compared by text.
    """

    def ngram_at(start: Column) -> list[Column]:
        return [get(words, start + offset) for offset in range(WINDOW_WORDS)]

    def pack_hash_and_start(start: Column) -> Column:
        return shiftleft(xxhash64(*ngram_at(start)), _POSITION_BITS).bitwiseOR(
            start.cast("long")
        )

    def resolve_ngram(key: Column) -> Column:
        start = key.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
        return struct(
            concat_ws(" ", *ngram_at(start)).alias("text"), start.alias("start")
        )

    def count_covered_words(starts: Column) -> Column:
        gaps = transform(starts, lambda start, i: get(starts, i + 1) - start)
        return aggregate(
            gaps, lit(0), lambda acc, gap: acc + least(gap, lit(WINDOW_WORDS))
        )

    keys = transform(sequence(lit(0), size(words) - WINDOW_WORDS), pack_hash_and_start)
    candidates = _items_with_duplicate_keys(
        keys, lambda key: shiftright(key, _POSITION_BITS)
    )
    repeated = _items_with_duplicate_keys(
        transform(candidates, resolve_ngram), lambda ngram: ngram["text"]
    )
    count = bind(sort_array(repeated["start"]), count_covered_words)
    return when(size(words) > WINDOW_WORDS, count).otherwise(0)


def _items_with_duplicate_keys(
    items: Column, key_func: Callable[[Column], Column]
) -> Column:
    """Return the items whose key is not unique. `key_func` must return the leading sort key."""

    def select_duplicates(sorted_items: Column) -> Column:
        def has_duplicate_key(item: Column, index: Column) -> Column:
            adjacent_keys = (
                key_func(get(sorted_items, index + offset)) for offset in (-1, 1)
            )
            return key_func(item).isin(*adjacent_keys)

        return F.filter(sorted_items, has_duplicate_key)

    return bind(sort_array(items), select_duplicates)
