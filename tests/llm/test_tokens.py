from __future__ import annotations

import base64
import hashlib
import random
import zlib
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from formbook.llm import bpe, jobs
from formbook.llm.inputs import RANKS_FILE, TOKENIZER_FILE, tokenizer_path
from formbook.llm.memo import encode_by_chunk
from formbook.llm.texts import TextBatch
from formbook.llm.token_store import (
    index_token_store,
    read_token_store,
    tokenize,
    write_token_store,
)
from formbook.sources.small import create_small_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    collect_by_id,
    documents,
    generate_text,
    read_sample_texts,
    with_conflicting_columns,
)

LONG_TEXTS = [
    "a" * 30_001,
    " " * 5_000 + "x",
    "".join(random.Random(0).choices("etaoin", k=40_000)),
    generate_text(1, 50_000),
]
LONG_TEXTS += [base64.b85encode(random.Random(0).randbytes(40_000)).decode()]


def reference_encoding(filename=RANKS_FILE, pattern=bpe.SPLIT_PATTERN):
    lines = map(bytes.split, tokenizer_path(filename).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def reference_token_ids(filename, texts):
    tokenizer = Tokenizer.from_file(str(tokenizer_path(filename)))
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def pack_token_ids(token_ids):
    return np.array(token_ids, "<u4").tobytes()


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.from_file(tokenizer_path(RANKS_FILE))


@pytest.fixture(scope="module")
def encoding():
    return reference_encoding()


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text(" \n\t\r\x1c\x85\xa0\u1680\u2003\u205f\u3000'stleraé1.🙂", max_size=30),
        max_size=20,
    )
)
def test_chunked_encoding_matches_tiktoken(vocabulary, encoding, texts):
    actual = encode_by_chunk(
        TextBatch.of(pa.array(texts, pa.string())), vocabulary.encode
    )
    assert actual.to_pylist() == [encoding.encode_ordinary(text) for text in texts]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text(" 'stlreAZz09/:@[`{~é²", max_size=40), max_size=10))
def test_splitting_long_chunks_preserves_tokens(vocabulary, encoding, texts):
    with patch("formbook.llm.memo._LONG_CHUNK_BYTES", 0):
        actual = encode_by_chunk(
            TextBatch.of(pa.array(texts, pa.string())), vocabulary.encode
        )
    assert actual.to_pylist() == [encoding.encode_ordinary(text) for text in texts]


def test_bpe_merges_leftmost_pair_first_on_rank_tie():
    ranks = {bytes([byte]): byte for byte in range(256)} | {
        b"aa": 256,
        b"ab": 257,
        b"aaaa": 258,
    }
    texts = pa.array([f"{'a' * length}b" for length in range(3, 40)])
    actual = bpe.Vocabulary(ranks).encode(texts).to_pylist()
    assert actual[:3] == [[256, 257], [258, 98], [258, 257]]
    assert actual[-1] == [258] * 9 + [256, 257]


def test_bpe_round_trip_job_matches_tiktoken(spark, small_data, encoding):
    texts = [*read_sample_texts(small_data).values(), *EDGE_CASE_TEXTS, *LONG_TEXTS]
    result_df = jobs.bpe_round_trip(spark, {"documents": documents(spark, texts)})
    actual = collect_by_id(result_df, "n_tokens", "ids_sha256", "decoded_sha256")
    for doc_id, text in enumerate(texts):
        token_ids = encoding.encode_ordinary(text or "")
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (pack_token_ids(token_ids), (text or "").encode())
        )
        assert actual[doc_id] == (len(token_ids), *digests)


def test_encode_supports_custom_vocabulary_and_split_pattern(spark):
    filename = "byte_bpe_multi_50k.tiktoken"
    pattern = r"\S+\s*|\s+"
    encoded_df = bpe.encode(
        documents(spark, EDGE_CASE_TEXTS),
        bpe.Vocabulary.from_file(tokenizer_path(filename), pattern),
    )
    expected = reference_encoding(filename, pattern).encode_ordinary_batch(
        [text or "" for text in EDGE_CASE_TEXTS]
    )
    assert collect_by_id(encoded_df, "token_ids") == dict(enumerate(expected))


@pytest.mark.parametrize("as_bytes", [False, True])
def test_decode_restores_duplicate_and_edge_case_rows(spark, vocabulary, as_bytes):
    docs_df = with_conflicting_columns(
        documents(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2])
    )
    decoded_df = bpe.decode(
        bpe.encode(docs_df, vocabulary, packed=as_bytes), vocabulary
    )
    assert_conflicting_columns_preserved(decoded_df)
    assert [
        row.decoded == (row.text or "").encode() for row in decoded_df.collect()
    ] == [True] * 2 * len(EDGE_CASE_TEXTS)


def test_bpe_handles_invalid_token_ids_and_malformed_utf8(spark, vocabulary):
    # Synthetic input, deliberately corrupted for this test.
    token_ids_df = create_small_table(
        spark,
        enumerate([None, [64], [64, -1], [10**6], [None]]),
        "doc_id long, token_ids array<int>",
    )
    assert collect_by_id(bpe.decode(token_ids_df, vocabulary), "decoded") == {
        0: b"",
        1: b"a",
        2: None,
        3: None,
        4: None,
    }
    truncated_df = create_small_table(
        spark,
        enumerate([pack_token_ids([64])[:3], pack_token_ids([64])]),
        "doc_id long, token_ids binary",
    )
    assert collect_by_id(
        bpe.decode(truncated_df.coalesce(1), vocabulary), "decoded"
    ) == {0: None, 1: b"a"}
    malformed_utf8_df = spark.range(1).select(
        F.unhex(F.lit("61FF62")).cast("string").alias("text")
    )
    assert (
        bpe.encode(malformed_utf8_df, vocabulary, round_trip=True).first().decoded
        == "a\ufffdb".encode()
    )


def test_token_files_job_matches_reference_tokenizer(spark, small_data):
    texts = [
        *read_sample_texts(small_data).values(),
        *EDGE_CASE_TEXTS,
        *LONG_TEXTS,
        generate_text(2, 100_000),
    ]
    actual = sorted(
        jobs.token_files(spark, {"documents": documents(spark, texts)}).collect()
    )
    sequences = [
        [*token_ids, 2] for token_ids in reference_token_ids(TOKENIZER_FILE, texts)
    ]
    offsets = np.cumsum([0, *map(len, sequences)])
    assert actual == [
        (doc_id, offsets[doc_id], len(token_ids), zlib.crc32(pack_token_ids(token_ids)))
        for doc_id, token_ids in enumerate(sequences)
    ]


def test_tokenize_supports_tokenizer_requiring_unchunked_text(spark):
    tokenized_df = tokenize(
        documents(spark, EDGE_CASE_TEXTS), tokenizer_path("word_bpe_49k.json")
    )
    assert collect_by_id(tokenized_df, "token_ids") == dict(
        enumerate(reference_token_ids("word_bpe_49k.json", EDGE_CASE_TEXTS))
    )


def test_orc_files_are_sorted_by_doc_id_and_have_stripe_indexes(spark, tmp_path):
    path = tmp_path / "tokens"
    docs_df = spark.range(6_000).selectExpr(
        "id * 7919 % 6000 AS doc_id", "SHA2(STRING(id), 512) AS text"
    )
    options = {"text_bytes_per_file": 300_000, "stripe_bytes": 2**16}
    write_token_store(docs_df, str(path), tokenizer_path(TOKENIZER_FILE), **options)
    file_paths = sorted(path.glob("part-*.orc"))
    files = [orc.ORCFile(file_path) for file_path in file_paths]
    assert len(files) == 3 and all(
        file.nstripes > 1 and file.row_index_stride == 1_000 for file in files
    )
    assert [
        doc_id
        for file in files
        for doc_id in file.read(["doc_id"])["doc_id"].to_pylist()
    ] == list(range(6_000))

    apache = spark._jvm.org.apache
    reader_options = apache.orc.OrcFile.readerOptions(spark._jsc.hadoopConfiguration())
    reader = apache.orc.OrcFile.createReader(
        apache.hadoop.fs.Path(str(file_paths[0])), reader_options
    )
    footer = reader.rows().readStripeFooter(reader.getStripes()[0]).toString()
    assert all(
        feature in footer for feature in ("BLOOM_FILTER", "ROW_INDEX", "DIRECT_V2")
    )

    filtered_df = read_token_store(spark, str(path)).where("doc_id = 4321")
    assert len(filtered_df.collect()) == 1
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 1_000


def test_index_assigns_offsets_to_duplicate_rows_and_null_ids(spark, tmp_path):
    docs_df = with_conflicting_columns(
        documents(spark, [(4, "a b"), (None, "a"), (4, "a b"), (9, None)])
    )
    write_token_store(
        docs_df, str(tmp_path / "tokens"), tokenizer_path(TOKENIZER_FILE), end_id=2
    )
    index = (
        index_token_store(spark, str(tmp_path / "tokens")).orderBy("start").collect()
    )
    assert [tuple(row[:3]) for row in index] == [
        (None, 0, 2),
        (4, 2, 3),
        (4, 5, 3),
        (9, 8, 1),
    ]


@pytest.mark.parametrize("job", [jobs.bpe_round_trip, jobs.token_files])
def test_tokenization_jobs_handle_empty_input(spark, job):
    assert job(spark, {"documents": documents(spark, [])}).collect() == []
