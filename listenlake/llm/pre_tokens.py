"""Split text into pre-tokens at exactly the same boundaries as tiktoken.

Regex libraries follow different Unicode versions, so they can disagree on whether a recently added
character is a letter. The pattern's character classes are therefore resolved through tiktoken
itself and expanded into explicit code point ranges.
"""

import re
import sys
from functools import cache

import numpy as np
import tiktoken

_MAX_BMP_CODE_POINT = 0xFFFF
_NAMED_CLASS = r"\\[pP]\{\w+\}|\\[sSdDwW]"
_ESCAPE = re.compile(rf"({_NAMED_CLASS})|\\.")
_SET_OR_ESCAPE = re.compile(rf"\[(?:\\.|[^\]\\])+\]|({_NAMED_CLASS})|\\.")


class PreTokeniser:
    """A compiled split pattern with a fast path for text in the Basic Multilingual Plane (BMP)."""

    def __init__(self, pattern: str):
        self._basic = _compile_pattern(pattern, _MAX_BMP_CODE_POINT)
        self._full = _compile_pattern(pattern, sys.maxunicode)

    def __call__(self, text: str) -> list[str]:
        is_bmp = len(text.encode("utf-16-le")) == 2 * len(text)
        return (self._basic if is_bmp else self._full).findall(text)


def _compile_pattern(pattern: str, max_code_point: int) -> re.Pattern:
    def expand_escape(escape: re.Match) -> str:
        if not escape[1]:
            return escape[0]
        ranges = (
            (low, min(high, max_code_point))
            for low, high in _code_point_ranges(escape[1])
        )
        return "".join(
            rf"\U{low:08x}-\U{high:08x}" for low, high in ranges if low <= high
        )

    def expand_character_class(match: re.Match) -> str:
        return (
            f"[{expand_escape(match)}]"
            if match[1]
            else _ESCAPE.sub(expand_escape, match[0])
        )

    return re.compile(_SET_OR_ESCAPE.sub(expand_character_class, pattern))


@cache
def _code_point_ranges(named_class: str) -> list[tuple[int, int]]:
    """Return the inclusive code point ranges that tiktoken matches for a character class.

    An encoding that uses the class as its pattern drops all other characters.
    """
    if named_class[1].isupper():
        excluded = _code_point_ranges(named_class[:2].lower() + named_class[2:])
        starts = [0, *(high + 1 for _, high in excluded)]
        ends = [low - 1 for low, _ in excluded]
        return list(zip(starts, [*ends, sys.maxunicode], strict=True))
    ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        "sieve", pat_str=named_class, mergeable_ranks=ranks, special_tokens={}
    )
    all_code_points = (
        np.r_[:0xD800, 0xE000 : sys.maxunicode + 1].astype("<u4").tobytes()
    )
    matched_chars = bytes(
        encoding.encode_ordinary(all_code_points.decode("utf-32-le"))
    ).decode()
    code_points = np.frombuffer(matched_chars.encode("utf-32-le"), "<u4")
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    return [(int(run[0]), int(run[-1])) for run in runs]
