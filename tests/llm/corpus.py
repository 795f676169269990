"""Helpers for generating synthetic text and small document DataFrames."""

import random
import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from listenlake.sources.inputs import create_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
SYLLABLES = {
    "de": "sch ein ung keit ber lich pf tz ü ö en ge".split(),
    "en": "th ing wh ly ed sh ea ou st er an re".split(),
    "ru": "ст но ов ра ни ко по пр ый ел ж ю".split(),
}


def generate_text(seed: int, num_words: int = 80, language: str = "en") -> str:
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_words(text: str, *positions: int) -> str:
    """Replace the words at the given positions with placeholders unique to this variant."""
    words = text.split()
    for position in positions:
        words[position] = f"edit{position}of{'x'.join(map(str, positions))}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_documents(spark, texts) -> DataFrame:
    return create_dataframe(spark, enumerate(texts), "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add columns whose names collide with an operator's, plus one that requires quoting."""
    return df.withColumns(dict.fromkeys((*column_names, "odd.name"), lit("clutter")))
