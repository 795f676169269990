"""Read and write UTF-8 CSV with a header and doubled-quote escaping, preserving values exactly."""

import csv
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    format_string,
    get,
    length,
    lit,
    monotonically_increasing_id,
    nullif,
    raise_error,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zeroifnull,
)

from listenlake.sources.inputs import parse_schema
from listenlake.sources.location import Location
from listenlake.sources.tables import replace_folder

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "lineSep": "\n",
}
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^,"\n]*+'


class MissingColumnsError(ValueError):
    """Raised when a CSV input is missing columns declared in its schema."""


def read_text_csv(
    source: Location, schema: str, file_column: str | None = None
) -> DataFrame:
    """Read the schema's columns from a CSV file or directory as strings, matching by name.

    Empty strings become null. Large files are split across tasks, even with multiline values.
    Reading fails on a record with too few or too many fields, on a quote within an unquoted field,
    and on a file whose header differs from the others. If set, `file_column` names an extra column
    containing each row's source file path.
    """
    source.require()
    lines = source.spark.read.text(
        source.literal, lineSep="\n", recursiveFileLookup=True
    )
    first_line = lines.first()
    header = next(csv.reader([first_line.value if first_line else ""]))
    expected_columns = parse_schema(schema).names
    if missing := [name for name in expected_columns if name not in header]:
        raise MissingColumnsError(f"{source.path} lacks the columns {missing}")

    record = col("record")
    is_header = col("number") == 0
    raw_fields = regexp_extract_all(
        concat(lit(","), record), lit(f",({_FIELD_PATTERN})"), 1
    )
    fields = transform(raw_fields, _unquote)
    is_valid = record.rlike(
        rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN})){{{len(header) - 1}}}\z"
    )
    parse_error = raise_error(
        format_string("Malformed record %s of %s", "number", "file")
    )
    is_malformed = ~is_valid | (is_header & (fields != lit(header)))
    rows = when(is_malformed, parse_error).when(~is_header, array(fields))
    parsed = (
        _assemble_records(lines)
        .filter(record != "")
        .select("file", explode(rows).alias("fields"))
    )
    fields_by_name = {
        name: col("fields")[header.index(name)] for name in expected_columns
    }
    columns = [
        nullif(field, lit("")).alias(name) for name, field in fields_by_name.items()
    ]
    return parsed.select(
        *columns, *([col("file").alias(file_column)] if file_column else [])
    )


def write_csv(rows: DataFrame, target: Location, order: Sequence[Column] = ()) -> None:
    """Overwrite a directory of CSV part files (see `published_location`).

    Empty strings are written as `""` and nulls as empty fields. Every part file has a header, and
    sorting the files by name preserves the row `order`.
    """
    partitioned = rows.repartitionByRange(*order) if order else rows
    replace_folder(partitioned, target, order, format="csv", **_CSV_OPTIONS)


def read_written_csv(source: Location, schema: str) -> DataFrame:
    """Read the output of `write_csv`, distinguishing empty strings from nulls."""
    # The reader turns the null marker into null even when quoted, so the marker must not be empty.
    reader = source.spark.read.options(
        multiLine=True, nullValue=uuid.uuid4().hex, **_CSV_OPTIONS
    )
    return reader.csv(
        source.literal, parse_schema(schema), enforceSchema=False, mode="FAILFAST"
    )


def _assemble_records(lines: DataFrame) -> DataFrame:
    """Assemble text lines into CSV records, returning `file`, zero-based `number` and `record`.

    A line ends a record if the file's cumulative quote count is even at that line. Each file split
    counts its record boundaries for both starting states, outside and inside a quoted value. A
    running sum of quotes over the preceding splits then determines which count applies.
    """
    split_keys = ["file", "split"]
    quote_count = regexp_count("value", lit('"')).alias("quotes")
    line_id = monotonically_increasing_id().alias("place")
    indexed_lines = lines.select(
        "_metadata.file_path", "_metadata.file_block_start", "*", quote_count, line_id
    )
    split_window = (
        Window.partitionBy(*split_keys)
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prior_lines = split_window.rowsBetween(Window.unboundedPreceding, -1)
    with_parity = indexed_lines.toDF(*split_keys, "line", "quotes", "place").withColumn(
        "parity", F.sum("quotes").over(split_window) % 2
    )
    end_counts = [count_if(col("parity") == parity) for parity in (0, 1)]

    prior_splits = (
        Window.partitionBy("file")
        .orderBy("split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    split_offsets = (
        with_parity.groupBy(*split_keys)
        .agg(F.sum("quotes").alias("quotes"), array(*end_counts).alias("ends"))
        .withColumn(
            "opening", (zeroifnull(F.sum("quotes").over(prior_splits)) % 2).cast("int")
        )
        .withColumn(
            "first", zeroifnull(F.sum(get("ends", "opening")).over(prior_splits))
        )
        .select(*split_keys, "opening", "first")
    )
    numbered = with_parity.withColumn(
        "ends", array(*(count.over(prior_lines) for count in end_counts))
    )
    record_lines = sort_array(collect_list(struct("split", "place", "line")))["line"]
    return (
        numbered.join(split_offsets, split_keys)
        .groupBy("file", (col("first") + get("ends", "opening")).alias("number"))
        .agg(
            regexp_replace(array_join(record_lines, "\n"), r"\r\z", "").alias("record")
        )
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)
