"""Convert fetched pages to WARC records, and assemble records into captures (one per fetch).

A crawler stores one fetch as several records, which reference each other via WARC-Concurrent-To
and may be in different files. They are reassembled by joining on those ids.
"""

import string
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    conv,
    count,
    explode,
    lit,
    lpad,
    md5,
    octet_length,
    pmod,
    regexp_replace,
    sha1,
    sort_array,
    struct,
    substring,
    translate,
    when,
    xxhash64,
)

from listenlake.functions.common import bind
from listenlake.llm.columns import null_to_empty
from listenlake.operators.joins import lookup, union_by_name
from listenlake.sources.scratch import materialize

# Record types that hold fetched content, and the standard WARC profile for duplicate payloads.
CAPTURE_TYPES = ("response", "revisit", "resource")
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_BASE32 = string.ascii_uppercase + "234567"
_RADIX32 = string.digits + string.ascii_uppercase[:22]
_RESPONSE_HEAD = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)


def record_id(record_type: str, page_id: Column, captured_at: datetime) -> Column:
    """Build a name-based UUID for a page's record, so ids are stable across reruns and retries."""
    name = concat_ws(
        " ", lit(f"{record_type} {captured_at.isoformat()}"), page_id.cast("string")
    )
    uuid_pattern = r"(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(md5(name), uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def record_headers(
    record_type: Column,
    identifier: Column,
    captured_at: datetime,
    extra_headers: dict[str, Column],
) -> Column:
    """Build the `headers` column of a WARC record for the page at `url`."""
    fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": identifier,
        "WARC-Date": lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": coalesce("url", lit("about:blank")),
        **extra_headers,
    }
    pairs = (
        struct(lit(name).alias("name"), fields[name].alias("value")) for name in fields
    )
    return array(*pairs).alias("headers")


def build_response_records(
    pages: DataFrame, captured_at: datetime, min_revisit_bytes: int = 0
) -> DataFrame:
    """Build one record for `write_archives` from each row of `page_id`, `url` and `html`.

    The payload is the UTF-8 HTML, or empty if null; a null URL becomes `about:blank`. Identical
    payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest id becomes
    a response, and the others become revisits that refer to it and store no payload. Rows with the
    same page id, including null, get the same record id.
    """
    payload = null_to_empty("html").cast("binary")
    hashed = pages.select(
        "page_id", "url", payload.alias("payload"), sha1(payload).alias("sha1")
    )
    id_bounds = F.min("page_id").alias("original"), F.max("page_id").alias("last")
    eligible = hashed.filter(octet_length("payload") >= min_revisit_bytes)
    duplicates = materialize(
        eligible.groupBy("sha1").agg(*id_bounds).filter("original < last").drop("last")
    )

    is_revisit = coalesce(col("page_id") > col("original"), lit(False))
    original_id = record_id("response", col("original"), captured_at)
    headers = record_headers(
        when(is_revisit, "revisit").otherwise("response"),
        record_id("response", col("page_id"), captured_at),
        captured_at,
        {
            "WARC-Payload-Digest": concat(
                lit("sha1:"), bind(col("sha1"), _hex_to_base32)
            ),
            "WARC-Refers-To": when(is_revisit, original_id),
            "WARC-Profile": when(is_revisit, IDENTICAL_PAYLOAD_PROFILE),
            "Content-Type": lit("application/http; msgtype=response"),
        },
    )
    length = octet_length("payload").cast("string")
    http_headers = concat(lit(_RESPONSE_HEAD), length, lit("\r\n\r\n"))
    block = concat(
        http_headers.cast("binary"),
        when(is_revisit, lit(b"")).otherwise(col("payload")),
    )
    return lookup(hashed, duplicates, "sha1").select(headers, block.alias("block"))


def assemble_captures(records: DataFrame, part_companions: int = 1000) -> DataFrame:
    """Group the output of `read_archives` into one nested row per response, revisit or resource.

    Each row has the `capture_id`, the capture record as `response`, and its companion records in
    the `requests` and `metadata` arrays, sorted by record id. A revisit also has the `original` it
    refers to, if that is in the input. Records are nested with all their columns, so drop unneeded
    columns first.

    Either record may declare a link, and metadata may also be linked through a request. A capture
    without companions has empty arrays. Records without an id and companions without a capture are
    dropped. Identical records are deduplicated, and if captures share an id, the one that sorts
    first is used.

    A capture is a single row with `part` 0 unless it has more than `part_companions` companions. In
    that case they are hash-partitioned into parts of about that size, and only part 0 has the
    response and the original.
    """
    other_columns = (
        col(f"`{name}`") for name in records.columns if name != "record_id"
    )
    record_struct = struct("record_id", *other_columns).alias("record")
    records = materialize(
        records.dropna(subset="record_id").select("record_id", record_struct)
    )
    record_type = col("record.record_type")
    captures = records.filter(record_type.isin(*CAPTURE_TYPES))
    companions = records.filter(record_type.isin("request", "metadata"))
    revisits = captures.filter(record_type == "revisit").select(
        "record_id", "record.refers_to"
    )
    originals = lookup(
        revisits.toDF("capture_id", "record_id").distinct(),
        captures,
        "record_id",
        "inner",
    )
    # Resolve links on ids only, then combine the full records in a single aggregation.
    assignments = _with_part_numbers(_map_records_to_captures(records), part_companions)
    role_dfs = [
        captures.toDF("capture_id", "record").withColumn("role", lit("response")),
        originals.withColumn("role", lit("original")),
        lookup(assignments, companions, "record_id", "inner").withColumn(
            "role", record_type
        ),
    ]

    def record_for_role(role: str) -> Column:
        return when(col("role") == role, col("record"))

    return (
        union_by_name(role_dfs)
        .fillna(0, "part")
        .groupBy("capture_id", "part")
        .agg(
            F.min(record_for_role("response")).alias("response"),
            sort_array(collect_set(record_for_role("request"))).alias("requests"),
            sort_array(collect_set(record_for_role("metadata"))).alias("metadata"),
            F.min(record_for_role("original")).alias("original"),
        )
    )


def _map_records_to_captures(records: DataFrame) -> DataFrame:
    """Map the `record_id` of each request or metadata record to its `capture_id`."""
    record_types = records.select("record_id", "record.record_type").toDF(
        "other", "other_type"
    )
    declared_links = records.select(
        "record_id",
        "record.record_type",
        explode("record.concurrent_to").alias("other"),
    )
    typed_links = materialize(
        lookup(declared_links, record_types.distinct(), "other", "inner").distinct()
    )
    links = typed_links.union(
        typed_links.select("other", "other_type", "record_id", "record_type")
    )

    def filter_links(source_type: str, *target_types: str) -> DataFrame:
        condition = (col("record_type") == source_type) & col("other_type").isin(
            *target_types
        )
        return links.filter(condition).select("record_id", "other")

    request_links = filter_links("request", *CAPTURE_TYPES)
    metadata_to_request = filter_links("metadata", "request")
    indirect_links = lookup(
        metadata_to_request, request_links.toDF("other", "capture_id"), "other", "inner"
    )
    return (
        indirect_links.drop("other")
        .union(request_links)
        .union(filter_links("metadata", *CAPTURE_TYPES))
    )


def _with_part_numbers(links: DataFrame, part_companions: int) -> DataFrame:
    """Add each companion's `part`, which is null unless its capture exceeds `part_companions`."""
    distinct_links = materialize(links.distinct())
    num_parts = ceil(count("*") / part_companions).alias("parts")
    oversized = materialize(
        distinct_links.groupBy("capture_id").agg(num_parts).filter("parts > 1")
    )
    part = pmod(xxhash64("record_id"), "parts").alias("part")
    return lookup(distinct_links, oversized, "capture_id").select(
        "record_id", "capture_id", part
    )


def _hex_to_base32(hexadecimal: Column) -> Column:
    """Convert a hex SHA-1 digest to base32, mapping every 10 hex digits to 8 base32 characters."""
    groups = (
        conv(substring(hexadecimal, start, 10), 16, 32) for start in range(1, 40, 10)
    )
    return translate(
        concat(*(lpad(group, 8, "0") for group in groups)), _RADIX32, _BASE32
    )
