import base64
import hashlib
import random
import sys

import pytest
import tiktoken

from listenlake.llm import bpe, queries
from listenlake.sources.inputs import create_dataframe
from tests.llm.corpus import make_documents, generate_text, with_conflicting_columns
from tests.support import sorted_rows

TEXT_FRAGMENTS = [
    "a",
    "the",
    "'s",
    "'",
    "re",
    "ll",
    " ",
    "  ",
    "\n",
    "1",
    "é",
    "📺",
    "!",
    "\u3000",
    "\x1c",
    "字",
]


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.load(queries.RANK_FILE)


@pytest.fixture(scope="module")
def encode_whole(vocabulary):
    token_rank_pairs = map(bytes.split, vocabulary.rank_lines.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in token_rank_pairs}
    encoding = tiktoken.Encoding(
        "t", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


@pytest.mark.parametrize(("chunk_chars", "overlap"), [(5, 5), (16, 12), (40, 30)])
def test_chunked_encoding_matches_whole_text_encoding(
    spark, vocabulary, encode_whole, chunk_chars, overlap
):
    rng = random.Random(chunk_chars)
    texts = [
        None,
        "",
        "a" * 300,
        " " * 200 + "x",
        "'s" * 100,
        "<|endoftext|>",
        *2 * [generate_text(1, 3_000)],
    ]
    texts += ["".join(rng.choices(TEXT_FRAGMENTS, k=n % 90)) for n in range(1_500)]
    encoded_df = bpe.encode(
        make_documents(spark, texts), vocabulary, chunk_chars, overlap
    )
    assert sorted_rows(bpe.decode(encoded_df, vocabulary)) == [
        (doc_id, text, encode_whole(text), (text or "").encode())
        for doc_id, text in enumerate(texts)
    ]


def test_unicode_pretokenization_matches_tiktoken(spark, vocabulary, encode_whole):
    code_points = [cp for cp in range(0x34000) if not 0xD800 <= cp < 0xE000] + [
        sys.maxunicode
    ]
    # A contraction is a separate token after a letter or digit, but not after other symbols.
    texts = ["".join(f"{chr(cp)}'s" for cp in code_points[n::8]) for n in range(8)]
    encoded_rows = sorted_rows(bpe.encode(make_documents(spark, texts), vocabulary))
    assert [
        doc_id
        for doc_id, text, token_ids in encoded_rows
        if token_ids != encode_whole(text)
    ] == []


def test_encode_preserves_extra_columns_and_duplicate_rows(
    spark, vocabulary, encode_whole
):
    rows = 2 * [(None, "short"), (None, generate_text(1))]
    documents_df = create_dataframe(spark, rows, "doc_id long, text string")
    documents_df = with_conflicting_columns(
        documents_df, "token_ids", "text_key", "stitched", "key"
    )
    encoded_df = bpe.encode(documents_df, vocabulary, chunk_chars=100, overlap=50)
    assert encoded_df.columns == documents_df.columns
    assert sorted_rows(encoded_df.drop("doc_id")) == sorted(
        (text, encode_whole(text), *4 * ["clutter"]) for _, text in rows
    )
    assert bpe.encode(make_documents(spark, []), vocabulary).isEmpty()


def test_decode_returns_raw_bytes_or_null(spark, vocabulary, encode_whole):
    partial_char_ids = encode_whole("𓀀")[:1]
    token_id_lists = [partial_char_ids, [], None, [None], [-1], [10**6]]
    encoded_df = create_dataframe(
        spark, enumerate(token_id_lists), "doc_id long, token_ids array<int>"
    )
    partial_bytes, *others = (
        raw
        for _, raw in sorted_rows(bpe.decode(encoded_df, vocabulary).drop("token_ids"))
    )
    assert 0 < len(partial_bytes) < 4 and "𓀀".encode().startswith(partial_bytes)
    assert others == [b"", None, None, None, None]


def test_decode_avoids_python_udfs_and_parses_vocabulary_once(
    spark, vocabulary, capsys
):
    bpe.decode(
        spark.range(3).selectExpr("array(int(id)) AS token_ids"), vocabulary
    ).explain()
    plan = capsys.readouterr().out
    assert [
        operator for operator in ("EvalPython", "from_json(") if operator in plan
    ] == []


def test_sample_checksums(spark, sample_dir, encode_whole):
    def summarize(text: str) -> tuple:
        token_ids = encode_whole(text)
        hash_inputs = (",".join(map(str, token_ids)), text)
        return len(token_ids), *(
            hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs
        )

    documents = sorted_rows(
        queries.read_table(spark, sample_dir, "documents").select("doc_id", "text")
    )
    assert sorted_rows(queries.document_tokens(spark, sample_dir)) == [
        (doc_id, *summarize(text)) for doc_id, text in documents
    ]
