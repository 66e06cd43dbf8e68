"""Tests for byte-level BPE against the pre-tokenization regex and tiktoken."""

import os
import random
import struct
import subprocess
import sys
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import regex
import tiktoken
from hypothesis import given
from hypothesis import strategies as st
from pyspark import cloudpickle
from pyspark.sql import functions as F

from modelyard.llm import jobs, pair_merging
from modelyard.llm.byte_pairs import DEFAULT_RANKS, BytePairTokenizer, read_tokens
from modelyard.llm.pair_merging import merge_pairs
from modelyard.llm.pre_tokens import PreTokenizer, prefix_scan
from tests.llm.support import DOCUMENT_SCHEMA, sha256, create_df

PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

PRE_TOKENIZER = PreTokenizer()
edge_case_texts = st.lists(
    st.text("''  stremvldS1²!\n\t\x1c\x85\xa0é́中\U0001f600"), max_size=5
)


def load_tiktoken_encoding(name=DEFAULT_RANKS):
    tokens = read_tokens(os.path.join(os.environ["TOKENIZER_DIR"], name))
    ranks = {token: rank for rank, token in enumerate(tokens)}
    return tiktoken.Encoding(
        name, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def slices(texts):
    encoded = [text.encode() for text in texts]
    joined = b"".join(encoded)
    return [
        joined[start:stop].decode()
        for start, stop in pairwise(PRE_TOKENIZER.boundaries(encoded))
    ]


@given(st.lists(st.integers(0, 8), max_size=40))
def test_prefix_scan_matches_sequential_composition(symbols):
    expected = symbols[:1]
    for symbol in symbols[1:]:
        expected.append(PRE_TOKENIZER.composed[expected[-1], symbol])
    assert (
        prefix_scan(np.array(symbols, np.uint8), PRE_TOKENIZER.composed).tolist()
        == expected
    )


@given(edge_case_texts)
def test_pre_tokens_match_split_regex(texts):
    assert slices(texts) == [
        match for text in texts for match in regex.findall(PATTERN, text)
    ]


def test_contractions_and_spaces_do_not_cross_text_boundaries():
    assert slices(["we'", "ll ", "go'l", "l"]) == [
        "we",
        "'",
        "ll",
        " ",
        "go",
        "'",
        "l",
        "l",
    ]


def test_leftmost_pair_merges_first_on_ties():
    assert merge_pairs(b"aaa", {b"a": 0, b"aa": 1}) == [1, 0]


@pytest.mark.parametrize("name", [DEFAULT_RANKS, "byte_bpe_multi_50k.tiktoken"])
def test_token_ids_match_tiktoken_on_edge_cases_and_long_words(name):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("' stremvld1.\n\xa0é中\U0001f600", k=60))
        for _ in range(2000)
    ]
    texts += [
        "<|endoftext|>",
        "a" * 30_001,
        " " * 5000,
        "".join(rng.choices("ACGT", k=50_000)),
    ]
    ids, _ = BytePairTokenizer(f"{os.environ['TOKENIZER_DIR']}/{name}").encode_texts(
        pa.array(texts)
    )
    assert ids.to_pylist() == load_tiktoken_encoding(name).encode_ordinary_batch(
        texts, num_threads=1
    )


def test_cache_overflow_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(pair_merging, "CACHED_SPELLINGS", 20)
    tokenizer = BytePairTokenizer()
    reference = load_tiktoken_encoding()
    rng = random.Random(2)
    for size in [0, *[300] * 30, 0]:
        text = "".join(rng.choices("aab ", k=size))
        assert tokenizer.encode_texts(pa.array([text]))[0].to_pylist() == [
            reference.encode_ordinary(text)
        ]
    assert len(tokenizer.speller.cached) == 20


def test_tokenizer_unpickles_on_worker_without_package(tmp_path):
    command = [
        sys.executable,
        "-I",
        "-c",
        "import pickle, sys; pickle.load(sys.stdin.buffer)",
    ]
    subprocess.run(
        command, input=cloudpickle.dumps(BytePairTokenizer()), cwd=tmp_path, check=True
    )


def test_character_classes_match_tiktoken_for_all_code_points():
    all_chars = "".join(
        chr(code) for code in range(0x110000) if not 0xD800 <= code < 0xE000
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    for symbol, pattern in enumerate([r"\p{L}", r"\p{N}", r"\s"], 1):
        encoding = tiktoken.Encoding(
            "", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        members = bytes(encoding.encode_ordinary(all_chars)).decode()
        assert np.flatnonzero(PRE_TOKENIZER.classes == symbol).tolist() == list(
            map(ord, members)
        )


def test_round_trip_preserves_edge_case_rows(spark):
    texts = [None, "", " ", "it's 20°C", "it's 20°C", "\0", "many words " * 300_000]
    tokenizer = BytePairTokenizer()
    reference = load_tiktoken_encoding()
    docs = create_df(spark, [(None, text) for text in texts], DOCUMENT_SCHEMA)
    encoded = tokenizer.encode(
        docs.withColumns({"token_ids": F.lit("x"), "input0": F.lit(3)})
    )
    rows = encoded.withColumn("decoded", tokenizer.decode("token_ids")).collect()
    assert [row.text for row in rows] == texts and {row.input0 for row in rows} == {3}
    for row in rows:
        assert row.token_ids == reference.encode_ordinary(row.text or "")
        assert (
            row.n_tokens == len(row.token_ids)
            and row.decoded == (row.text or "").encode()
        )
        sizes = map(len, reference.decode_tokens_bytes(row.token_ids))
        assert row.token_offsets == np.cumsum([0, *sizes])[:-1].tolist()
    assert tokenizer.encode(create_df(spark, [], DOCUMENT_SCHEMA)).collect() == []
    for row, round_trip_row in zip(
        rows, tokenizer.round_trip(docs).collect(), strict=True
    ):
        assert np.frombuffer(round_trip_row.packed_ids, "<u4").tolist() == row.token_ids
        assert round_trip_row.decoded == row.decoded


def test_handles_invalid_utf8_and_unknown_ids(spark):
    # Deliberately invalid UTF-8: a truncated multi-byte sequence and a byte that is never valid.
    tokenizer = BytePairTokenizer()
    invalid_utf8 = b"caf\xc3 \xff'll"
    encoded = tokenizer.encode(
        spark.range(1).select(F.lit(invalid_utf8).cast("string").alias("text"))
    )
    assert encoded.select(tokenizer.decode("token_ids")).first()[0] == invalid_utf8
    ids = create_df(
        spark, [([64, None, -4, 10**6, 65],), (None,), ([],)], "ids array<int>"
    )
    assert [row[0] for row in ids.select(tokenizer.decode("ids")).collect()] == [
        b"ab",
        None,
        b"",
    ]


def test_decode_span_matches_byte_slice(spark):
    tokenizer = BytePairTokenizer()
    text = "Unbelievable naïveté"
    spans = [
        (t, start, stop)
        for t in (text, "")
        for start in range(24)
        for stop in range(24)
    ]
    encoded = tokenizer.encode(
        create_df(spark, spans, "text string, start int, stop int")
    )
    actual = encoded.select(
        tokenizer.decode_span(F.col("start"), F.col("stop"))
    ).collect()
    assert [row[0] for row in actual] == [
        t.encode()[start:stop] for t, start, stop in spans
    ]


def test_job_digests_match_tiktoken(spark, small_dir):
    reference, expected = load_tiktoken_encoding(), []
    for doc in pq.read_table(f"{small_dir}/documents.parquet").to_pylist():
        ids = reference.encode_ordinary(text := doc["text"] or "")
        packed = struct.pack(f"<{len(ids)}I", *ids)
        expected.append((doc["doc_id"], len(ids), sha256(packed), sha256(text)))
    assert sorted(
        map(tuple, jobs.digest_byte_pairs(spark, small_dir).collect())
    ) == sorted(expected)
