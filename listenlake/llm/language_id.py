"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is greedily parsed into the longest phrases that occur in a language's reference text. The
cost of encoding a phrase is the log of the reference length, so the phrase count times that cost
estimates the cross entropy. The language with the lowest estimate is predicted. Only a bounded
sample of labelled text is collected; each document is then parsed in full, without a shuffle.
"""

from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    length,
    lit,
    min_by,
    pmod,
    substring,
    when,
    xxhash64,
)

from listenlake.llm.columns import unique_column_name
from listenlake.llm.suffix_automaton import SEPARATOR, PhraseParser, suffix_automaton
from listenlake.llm.workers import (
    get_bytes_and_offsets,
    prepare_workers,
    udf_with_tables,
)

UNDETERMINED = "und"
_SPACE = ord(" ")
# Map ASCII digits, punctuation and control characters to spaces; they carry little language signal.
_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else _SPACE for byte in range(256)
)


class LanguageModel(NamedTuple):
    """Language labels sorted by name, and the normalised reference text for each."""

    languages: tuple[str, ...]
    texts: tuple[bytes, ...]


def has_letter(text: Column) -> Column:
    return coalesce(text.rlike(r"\p{L}"), lit(False))


def train_language_model(
    labelled_docs: DataFrame,
    excerpts: int = 256,
    excerpt_chars: int = 400,
    language_bytes: int = 1 << 16,
    model_bytes: int = 1 << 19,
    max_languages: int = 256,
) -> LanguageModel:
    """Build reference texts from rows with a non-null `lang` and at least one letter in `text`.

    The sample is bounded: each language takes `excerpt_chars` from the middle of at most `excerpts`
    distinct texts, selected by hash. The result is truncated to `language_bytes` or an equal share
    of `model_bytes`, whichever is smaller. A task needs about 300 bytes of memory per retained
    byte. Raises ValueError if there are more than `max_languages` labels.
    """
    text = col("text")
    text_hash = xxhash64("text")
    start = greatest(((length(text) - excerpt_chars) / 2).cast("int"), lit(1))
    excerpt = substring(text, start, excerpt_chars)
    sample = (
        labelled_docs.filter(col("lang").isNotNull() & has_letter(text))
        .select("lang", text_hash.alias("digest"), excerpt.alias("excerpt"))
        .groupBy("lang", pmod("digest", lit(excerpts)))
        .agg(min_by("excerpt", "digest"))
    )
    by_language = defaultdict(list)
    for language, _, sampled_text in sorted(
        sample.limit(max_languages * excerpts + 1).collect()
    ):
        by_language[language].append(sampled_text)
    if len(by_language) > max_languages:
        raise ValueError(
            f"The rows are labelled with more than {max_languages} languages"
        )
    byte_limit = min(language_bytes, model_bytes // max(len(by_language), 1))
    streams = (
        to_normalised_bytes(pa.array([" ".join(texts)]))
        for texts in by_language.values()
    )
    return LanguageModel(
        tuple(by_language),
        tuple(stream[1 : byte_limit + 1].tobytes() for stream in streams),
    )


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and a confidence `score` between 0 and 1, using only the `text` column.

    The score is the predicted language's softmax probability, where each extra phrase makes a
    language e times less likely. It is 0 if even the best parse takes more bits than the raw text,
    as with an unseen script or random letters. Ties are broken by language name. Texts that are
    null or contain no letters get `und` with score 0, as do all texts if the model is empty.
    """
    if not model.languages:
        return documents.withColumns(
            {"lang_pred": lit(UNDETERMINED), "score": lit(0.0)}
        )
    prepare_workers(documents.sparkSession)
    automata = [suffix_automaton(reference) for reference in model.texts]
    # A phrase costs at least 8 bits (one literal byte), so that a language with very little
    # reference text is not favoured by its low cost per phrase.
    phrase_bits = np.log2([[max(len(reference), 256)] for reference in model.texts])

    def predict_batch(parsers: Sequence[PhraseParser], texts: pa.Array) -> pa.Array:
        filled_texts = texts.fill_null("")
        costs = count_phrases(filled_texts, parsers) * phrase_bits
        min_costs = costs.min(axis=0)
        is_compressible = min_costs <= 8.0 * pc.binary_length(filled_texts).to_numpy()
        scores = is_compressible / np.exp((min_costs - costs) / phrase_bits.max()).sum(
            axis=0
        )
        labels = pa.array(model.languages).take(costs.argmin(axis=0))
        is_valid = texts.is_valid()
        fields = pc.if_else(is_valid, labels, UNDETERMINED), pc.if_else(
            is_valid, scores, 0.0
        )
        return pa.StructArray.from_arrays(fields, ["lang_pred", "score"])

    predict_udf = udf_with_tables(
        lambda: list(map(PhraseParser, automata)),
        predict_batch,
        "lang_pred string, score double",
    )
    text = col("text")
    prediction_col = unique_column_name(documents, "best_language")
    predictions = documents.withColumn(
        prediction_col, predict_udf(when(has_letter(text), text))
    )
    output_cols = {name: col(prediction_col)[name] for name in ("lang_pred", "score")}
    return predictions.withColumns(output_cols).drop(prediction_col)


def count_phrases(texts: pa.Array, parsers: Sequence[PhraseParser]) -> np.ndarray:
    """Return phrase counts with one row per parser and one column per text."""
    stream = to_normalised_bytes(texts)
    text_offsets = np.flatnonzero(stream == SEPARATOR)
    start_masks = (parser.phrase_starts(stream) for parser in parsers)
    return np.array(
        [np.add.reduceat(mask, text_offsets, dtype=np.int32) for mask in start_masks]
    )


def to_normalised_bytes(texts: pa.Array) -> np.ndarray:
    """Concatenate texts as lowercase bytes, collapsing spaces and prefixing each with a separator."""
    data, offsets = get_bytes_and_offsets(pc.utf8_lower(texts))
    letters = np.frombuffer(data.tobytes().translate(_LETTERS_ONLY), np.uint8)
    stream = np.insert(letters, offsets[:-1], SEPARATOR)
    is_space = stream == _SPACE
    return stream[~(is_space & np.roll(is_space, 1))]
