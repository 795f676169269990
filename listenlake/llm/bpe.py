"""Byte-level BPE encoding over overlapping chunks, and decoding.

Long texts are split into slightly overlapping chunks, which are distributed across the cluster and
pre-tokenised independently. A chunk's leading pre-tokens may be wrong, but it agrees with the
previous chunk from their first shared boundary (the sync point) onwards, so the two are merged
there. A text that fits in one chunk needs no merging and is encoded without a shuffle.
"""

import base64
import json
import os
from array import array
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    concat,
    concat_ws,
    flatten,
    forall,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    octet_length,
    posexplode,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from listenlake.functions.common import bind
from listenlake.llm.columns import null_to_empty, unique_column_name
from listenlake.llm.pre_tokens import PreTokeniser
from listenlake.llm.workers import (
    get_bytes_and_offsets,
    prepare_workers,
    udf_with_tables,
)
from listenlake.operators.joins import lookup

# Pre-tokens for byte-level vocabularies: contractions, letters, digits, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_ID_BYTES = 4
_MAX_CACHED_PRE_TOKENS = 1 << 18
_MAX_CACHED_PRE_TOKEN_CHARS = 32


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a rank file (one base64 token and its rank per line) and the split pattern.

    The pattern must match every character and contain no capture groups or lookbehinds. The end of
    a match may depend on at most `lookahead` following characters.
    """

    rank_lines: bytes
    pattern: str = SPLIT_PATTERN
    lookahead: int = 3

    @classmethod
    def load(
        cls, filename: str, directory: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> Self:
        """Load a rank file from `directory` (default: TOKENIZER_DIR). Only the driver needs it."""
        return cls(
            Path(directory or os.environ["TOKENIZER_DIR"], filename).read_bytes(),
            pattern,
        )

    def ranks(self) -> dict[bytes, int]:
        lines = map(bytes.split, self.rank_lines.splitlines())
        return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    chunk_chars: int = 1 << 15,
    overlap: int = 256,
) -> DataFrame:
    """Add `token_ids` for each `text`, identical to encoding it without chunking.

    No special tokens are used. Null and empty texts produce no ids, and all rows are returned,
    including duplicates. If a pre-token spans an entire overlap, so that two chunks share no
    boundary, that text falls back to unchunked encoding.
    """
    if not 0 < overlap <= chunk_chars:
        raise ValueError("The overlap must be positive and no longer than a chunk")
    prepare_workers(documents.sparkSession)
    encode_udf = udf_with_tables(
        partial(_Encoder, vocabulary), _Encoder.whole, "array<int>"
    )
    text = null_to_empty("text")
    fits_one_chunk = octet_length(text) <= chunk_chars
    key_col = unique_column_name(documents, "text_key")
    merged_col = unique_column_name(documents, "stitched")
    long_docs = documents.filter(~fits_one_chunk).withColumn(key_col, sha2(text, 256))
    chunks = _split_into_chunks(
        long_docs.select(key_col, "text").toDF("key", "text"), chunk_chars, overlap
    )
    encoded = _merge_encoded_chunks(
        _encode_chunks(chunks, vocabulary, chunk_chars)
    ).toDF(key_col, merged_col)
    fallback_ids = encode_udf(when(isnull(merged_col), text).otherwise(""))
    long_docs = lookup(long_docs, encoded, key_col).withColumn(
        "token_ids", coalesce(merged_col, fallback_ids)
    )
    short_docs = documents.filter(fits_one_chunk).withColumn(
        "token_ids", encode_udf(text)
    )
    return short_docs.union(long_docs.drop(key_col, merged_col))


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `decoded`, the concatenated raw bytes of the tokens in `token_ids`.

    The column is binary because a token may end mid-character. It is null if the array is null, or
    contains a null or an out-of-vocabulary id. No Python worker is needed.
    """
    tokens_by_id = _tokens_by_id(vocabulary)

    def concat_tokens(tokens: Column) -> Column:
        return when(forall(tokens, isnotnull), concat_ws("", tokens).cast("binary"))

    tokens = transform("token_ids", lambda token_id: get(tokens_by_id, token_id))
    return encoded.withColumn("decoded", bind(tokens, concat_tokens))


class _Encoder:
    """Per-task encoder for one vocabulary. Token ids are packed as 32-bit integers."""

    def __init__(self, vocabulary: Vocabulary):
        self._lookahead = vocabulary.lookahead
        self._split = PreTokeniser(vocabulary.pattern)
        self._ids = _PreTokenCache(vocabulary.ranks())

    def whole(self, texts: pa.Array) -> pa.Array:
        return _unpack_token_ids(
            [self._encode(self._split(text)) for text in texts.to_pylist()]
        )

    def up_to_seams(self, chunks: pa.Array, own_chars: int) -> pa.Array:
        encoded = [self._up_to_seam(chunk, own_chars) for chunk in chunks.to_pylist()]
        ids, skip_counts = zip(*encoded, strict=True)
        fields = _unpack_token_ids(list(ids)), pa.array(skip_counts, pa.int32())
        return pa.StructArray.from_arrays(fields, ["ids", "surplus"])

    def _encode(self, pre_tokens: list[str]) -> bytes:
        return b"".join(map(self._ids.__getitem__, pre_tokens))

    def _up_to_seam(self, chunk: str, own_chars: int) -> tuple[bytes, int | None]:
        """Return a chunk's ids up to its sync point, and how many ids to skip in the next chunk.

        The next chunk starts at `own_chars`, so splitting the overlap alone gives its leading
        pre-tokens. Boundaries too close to the truncated end are unreliable and are ignored. The
        count is None if there is no sync point.
        """
        pre_tokens = self._split(chunk)
        if len(chunk) <= own_chars:
            return self._encode(pre_tokens), 0
        next_pre_tokens = self._split(chunk[own_chars:])
        count_by_end = {
            end: count for count, end in enumerate(accumulate(map(len, pre_tokens)), 1)
        }
        for count, start in enumerate(
            accumulate(map(len, next_pre_tokens), initial=own_chars)
        ):
            if start in count_by_end and start + self._lookahead <= len(chunk):
                skip_count = len(self._encode(next_pre_tokens[:count])) // _ID_BYTES
                return self._encode(pre_tokens[: count_by_end[start]]), skip_count
        return b"", None


class _PreTokenCache(dict[str, bytes]):
    """Bounded cache of packed token ids by pre-token. Only short pre-tokens are cached."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        match_all_pattern = r"[\s\S]+"
        self._merge = tiktoken.Encoding(
            "pieces",
            pat_str=match_all_pattern,
            mergeable_ranks=ranks,
            special_tokens={},
        ).encode_ordinary

    def __missing__(self, pre_token: str) -> bytes:
        ids = array("i", self._merge(pre_token)).tobytes()
        if len(self) >= _MAX_CACHED_PRE_TOKENS:
            self.clear()
        if len(pre_token) <= _MAX_CACHED_PRE_TOKEN_CHARS:
            self[pre_token] = ids
        return ids


def _tokens_by_id(vocabulary: Vocabulary) -> Column:
    """Build a constant array of tokens indexed by id, which Spark parses once at planning time.

    Tokens are cast to strings because `concat_ws` requires them; the cast preserves the bytes.
    """
    tokens = {
        rank: base64.b64encode(token).decode()
        for token, rank in vocabulary.ranks().items()
    }
    tokens_json = json.dumps([tokens.get(rank) for rank in range(max(tokens) + 1)])
    return from_json(lit(tokens_json), "array<binary>").cast("array<string>")


def _unpack_token_ids(packed_ids: list[bytes]) -> pa.ListArray:
    data, offsets = get_bytes_and_offsets(pa.array(packed_ids, pa.large_binary()))
    return pa.ListArray.from_arrays(
        (offsets // _ID_BYTES).astype(np.int32), data.view(np.int32)
    )


def _split_into_chunks(texts: DataFrame, chunk_chars: int, overlap: int) -> DataFrame:
    """Split each distinct text into numbered chunks, hash-partitioned across the cluster."""

    def add_overlaps(chunks: Column) -> Column:
        def with_overlap(chunk: Column, index: Column) -> Column:
            return concat(
                chunk, substring(null_to_empty(get(chunks, index + 1)), 1, overlap)
            )

        return transform(chunks, with_overlap)

    chunks = regexp_extract_all("text", lit(f"(?s).{{1,{chunk_chars}}}+"), 0)
    numbered_chunks = posexplode(bind(chunks, add_overlaps)).alias("number", "chunk")
    return texts.select("key", numbered_chunks).distinct()


def _encode_chunks(
    chunks: DataFrame, vocabulary: Vocabulary, chunk_chars: int
) -> DataFrame:
    encode_batch = partial(_Encoder.up_to_seams, own_chars=chunk_chars)
    encode_udf = udf_with_tables(
        partial(_Encoder, vocabulary), encode_batch, "ids array<int>, surplus int"
    )
    return chunks.withColumn("part", encode_udf("chunk")).select(
        "key", "number", "part.*"
    )


def _merge_encoded_chunks(chunks: DataFrame) -> DataFrame:
    """Concatenate each text's ids, deduplicating overlaps; null if a sync point is missing."""

    def concat_chunks(sorted_chunks: Column) -> Column:
        def trim_overlap(chunk: Column, index: Column) -> Column:
            skip_count = coalesce(get(sorted_chunks, index - 1)["surplus"], lit(0))
            return F.slice(chunk["ids"], skip_count + 1, size(chunk["ids"]))

        return flatten(transform(sorted_chunks, trim_overlap))

    ids = bind(
        sort_array(collect_list(struct("number", "surplus", "ids"))), concat_chunks
    )
    return chunks.groupBy("key").agg(when(F.count("surplus") == F.count("*"), ids))
