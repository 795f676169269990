"""Column expressions for JSON strings of any size and nesting depth."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    btrim,
    coalesce,
    concat,
    expr,
    from_json,
    get_json_object,
    inline,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    shiftright,
    size,
    struct,
    substring,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from listenlake.functions.common import bind

_CORRUPT_RECORD_COLUMN = "refused by the reader"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    **dict.fromkeys(["maxNestingDepth", "maxNumLen", "maxStringLen"], str(2**31 - 1)),
}
# The only JSON parser limit that cannot be raised through an option.
_MAX_KEY_LENGTH = 50_000
_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_STRING = f'"{_STRING_BODY}"'
_VALID_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or contains only Unicode whitespace."""
    return text.rlike(r"\A\p{IsWhite_Space}*+\z")


def is_json(text: Column) -> Column:
    """Check whether the text is exactly one strict JSON value. Never returns null.

    Spark's parsers ignore anything after the first value, so the text is parsed both as an object
    member and as an array element: no trailing text is valid in both positions. If a key could
    exceed the parser's length limit, valid strings are first replaced with empty strings.
    """
    strings_emptied = regexp_replace(text, rf'\G([^"]*+){_VALID_STRING}', '$1""')
    parser_input = when(
        octet_length(text) > _MAX_KEY_LENGTH, strings_emptied
    ).otherwise(text)

    def parses_when_wrapped(prefix: str, suffix: str) -> Column:
        wrapped = concat(lit(prefix), parser_input, lit(suffix + ',"closed":true}'))
        return from_json(wrapped, "closed boolean", _STRICT_JSON_OPTIONS)["closed"]

    return coalesce(
        parses_when_wrapped('{"value":', "") & parses_when_wrapped('{"value":[', "]"),
        lit(False),
    )


def may_contain_string_prefix(document: Column, prefixes: Sequence[str]) -> Column:
    """Return false only if no string in the document starts with one of the prefixes.

    A substring search is much cheaper than parsing, so it makes a useful prefilter (Palkar et al.,
    "Filter Before You Parse", 2018). Documents with escape sequences always pass, because an escape
    can encode any character.
    """
    return reduce(
        or_, map(document.contains, [*(f'"{prefix}' for prefix in prefixes), "\\"])
    )


def extract_text_fields(
    document: Column, field_names: Sequence[str], verbatim: Sequence[str]
) -> Column:
    """Extract top-level fields as string columns, parsing each document once in the common case.

    Strings are unescaped, and duplicate keys resolve to the last value. A field is null if the key
    is missing, its value is null or the document is not an object.

    The JSON parser normalizes non-string values: 1.50 to 1.5, -0 to 0, [1, 2] to [1,2]. If that may
    have affected a `verbatim` field, or parsing failed, fields are sliced from the raw text instead.
    """

    def members_to_struct(members: Column) -> Column:
        def get_last_value(name: str) -> Column:
            matches = F.filter(members, lambda member: member["key"] == name)
            return try_element_at(matches, lit(-1))["value"].alias(name)

        return struct(*map(get_last_value, field_names))

    def apply_raw_fallback(fields: Column) -> Column:
        fallback_conditions = [
            fields[_CORRUPT_RECORD_COLUMN].isNotNull(),
            *(_may_be_reformatted(fields[n]) for n in verbatim),
        ]
        parsed_fields = struct(*(fields[name].alias(name) for name in field_names))
        raw_fields = bind(_members(document), members_to_struct)
        return when(reduce(or_, fallback_conditions), raw_fields).otherwise(
            parsed_fields
        )

    schema = StructType(
        [
            StructField(name, StringType())
            for name in (*field_names, _CORRUPT_RECORD_COLUMN)
        ]
    )
    return inline(
        transform(
            array(from_json(document, schema, _STRICT_JSON_OPTIONS)), apply_raw_fallback
        )
    )


def shape(document: Column) -> Column:
    """Reduce a document to its keys and types: empty string values and single-digit numbers."""
    return regexp_replace(
        document,
        rf'({_STRING}\s*+:)|("){_STRING_BODY}(")|-?(\d)[\d.eE+-]*+',
        "$1$2$3$4",
    )


def extract_field_types(json_shape: Column) -> Column:
    """Return each top-level `field` and `json_type` of a `shape` result; null for non-objects."""

    def infer_field_type(member: Column) -> Column:
        first_char = substring(member["value"], 1, 1)
        json_type = (
            when(first_char.isNull(), "null")
            .when(first_char == "", "string")
            .when(first_char == "{", "object")
            .when(first_char == "[", "array")
            .when(first_char.isin("t", "f"), "boolean")
            .otherwise("number")
        )
        return struct(member["key"].alias("field"), json_type.alias("json_type"))

    return transform(_members(json_shape), infer_field_type)


def _may_be_reformatted(text: Column) -> Column:
    """Cheaply check whether a parsed value could be a float, zero, array or object."""
    may_be_number = (text < ":") & (
        text.contains(".") | (text == "0") | text.endswith('Infinity"')
    )
    return may_be_number | text.startswith("[") | text.startswith("{")


def _members(document: Column) -> Column:
    """Return an object's top-level `key`/`value` pairs: strings unescaped, other values verbatim.

    The text is split into tokens that each end in a bracket, comma or colon outside a string. A
    fold tracks the nesting depth and records the offsets of top-level delimiters. Keys and values
    are the substrings between those offsets.
    """
    tokens = regexp_extract_all(
        document, lit(rf'\G(?:{_STRING}|[^"\[\]{{}},:]++)*+.'), 0
    )

    def scan_token(acc: Column, token: Column) -> Column:
        delimiter = substring(token, -1, 1)
        end = acc["end"] + length(token)
        is_opening = delimiter.isin("[", "{")
        is_closing = delimiter.isin("]", "}")
        depth = acc["depth"] + is_opening.cast("int")
        offsets = when(depth == 1, concat(acc["cuts"], array(end))).otherwise(
            acc["cuts"]
        )
        next_depth = depth - is_closing.cast("int")
        return struct(
            next_depth.alias("depth"), end.alias("end"), offsets.alias("cuts")
        )

    def extract_members(acc: Column) -> Column:
        offsets = acc["cuts"]

        def get_segment(i: Column) -> Column:
            raw_text = substring(
                document, offsets[i] + 1, offsets[i + 1] - offsets[i] - 1
            )
            return bind(btrim(raw_text, lit(" \t\r\n")), _json_value_to_text)

        def build_member(_: Column, i: Column) -> Column:
            return struct(
                get_segment(2 * i).alias("key"), get_segment(2 * i + 1).alias("value")
            )

        return transform(
            array_repeat(lit(0), shiftright(size(offsets) - 1, 1)), build_member
        )

    initial = expr(
        "CAST((0, 0, array()) AS struct<depth: int, end: int, cuts: array<int>>)"
    )
    return when(
        document.rlike(r"\A\s*+\{"),
        aggregate(tokens, initial, scan_token, extract_members),
    )


def _json_value_to_text(written: Column) -> Column:
    unescaped = when(written.contains("\\"), get_json_object(written, "$"))
    content = coalesce(unescaped, substring(written, 2, length(written) - 2))
    return when(written.startswith('"'), content).when(written != "null", written)
