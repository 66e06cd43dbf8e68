"""Byte-level BPE encoding and decoding using a token rank file.

Texts are pre-tokenised in batches, and merges run only on distinct pre-tokens that are missing
from the task's cache. No shuffle or training is required.
"""

import base64
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.llm.frames import column, with_outputs
from modelyard.llm.kernels import as_bytes, sizes_to_offsets
from modelyard.llm.pair_merging import BytePairEncoder
from modelyard.llm.pre_tokens import PreTokenizer

DEFAULT_RANKS = "byte_bpe_50k.tiktoken"


def read_tokens(path: str) -> list[bytes]:
    """Read `<Base64 token> <rank>` lines into a list indexed by rank. Unused ranks are empty."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    tokens = {int(rank): base64.b64decode(token) for token, rank in lines}
    if len({token for token in tokens.values() if len(token) == 1}) < 256:
        raise ValueError(f"{path} lacks a token for some single byte")
    return [tokens.get(rank, b"") for rank in range(max(tokens) + 1)]


def _to_binary_array(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Wrap `data` as a zero-copy Arrow binary array split at `offsets`."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _list_offsets(lists: pa.Array) -> np.ndarray:
    return sizes_to_offsets(np.asarray(pc.list_value_length(lists).fill_null(0)))


def _decode_token_ids(tokens: pa.Array, id_lists: pa.Array) -> pa.Array:
    """Decode each list of ids to bytes, preserving nulls. Unknown ids map to the last token."""
    ids = np.asarray(id_lists.flatten().fill_null(-1)).clip(-1, len(tokens) - 1)
    parts = tokens.take(ids % len(tokens))
    grouped = pa.LargeListArray.from_arrays(
        _list_offsets(id_lists), parts, mask=id_lists.is_null()
    )
    return pc.binary_join(grouped, tokens[-1]).cast(pa.binary())


class BytePairTokenizer:
    """Encodes and decodes full texts using the rank file at `path`, without special tokens.

    By default, the rank file is loaded from the directory in the `TOKENIZER_DIR` environment
    variable.
    """

    def __init__(self, path: str | None = None):
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError("give the path of a rank file, or set TOKENIZER_DIR")
        tokens = read_tokens(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS)
        )
        self.splitter = PreTokenizer()
        self.speller = BytePairEncoder(tokens)
        self.tokens = pa.array([*tokens, b""], pa.large_binary())
        self.sizes = np.array([*map(len, tokens)])

    def encode_texts(self, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Return each text's token ids and the starting byte offset of each token in that text."""
        texts = as_bytes(texts)
        ids = self.speller.spell(
            _to_binary_array(b"".join(texts), self.splitter.boundaries(texts))
        )
        token_starts = sizes_to_offsets(self.sizes.take(ids))
        text_starts = sizes_to_offsets([*map(len, texts)])
        bounds = np.searchsorted(token_starts, text_starts).astype(np.int32)
        offsets = (token_starts[:-1] - text_starts[:-1].repeat(np.diff(bounds))).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(bounds, ids), pa.ListArray.from_arrays(
            bounds, offsets
        )

    def encode(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add or replace the `token_ids`, `token_offsets` and `n_tokens` columns.

        Offsets give each token's starting byte in the UTF-8 text. Null and empty texts produce no
        tokens. Texts and words of any length are encoded without truncation in O(n log n) time.
        Duplicate rows are preserved, and empty input produces empty output.
        """

        def encode_batch(texts: pa.Array) -> tuple:
            ids, offsets = self.encode_texts(texts)
            return ids, offsets, ids.value_lengths()

        schema = "token_ids array<int>, token_offsets array<int>, n_tokens long"
        return with_outputs(
            docs, encode_batch, schema, [column(text_column).cast("string")]
        )

    def round_trip(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Encode and decode in the same worker, adding `packed_ids`, `n_tokens` and `decoded` bytes.

        Ids are packed as little-endian uint32, the format that training data loaders expect.
        """

        def round_trip_batch(texts: pa.Array) -> tuple:
            ids, _ = self.encode_texts(texts)
            packed = np.asarray(ids.flatten()).astype("<u4").tobytes()
            decoded = _decode_token_ids(self.tokens, ids)
            return (
                _to_binary_array(packed, 4 * _list_offsets(ids)),
                ids.value_lengths(),
                decoded,
            )

        schema = "packed_ids binary, n_tokens long, decoded binary"
        return with_outputs(
            docs, round_trip_batch, schema, [column(text_column).cast("string")]
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes, skipping null and unknown ids. A null array returns null.

        Decoding all of a text's ids is lossless. A partial sequence may end mid-character.
        """
        tokens = self.tokens

        @F.arrow_udf("binary")
        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return (_decode_token_ids(tokens, id_lists) for id_lists in batches)

        return decode_batches(ids)

    def decode_span(self, start: Column, stop: Column) -> Column:
        """Return bytes [`start`, `stop`) of each encoded text, decoding only overlapping tokens."""
        offsets = F.col("token_offsets")
        first = F.greatest(
            F.size(F.filter(offsets, lambda offset: offset <= start)), F.lit(1)
        )
        last = F.size(F.filter(offsets, lambda offset: offset < stop))
        decoded = self.decode(
            F.slice("token_ids", first, F.greatest(last - first + 1, F.lit(0)))
        )
        prefix_length = start - F.coalesce(F.get(offsets, first - 1), F.lit(0))
        return F.substring(
            decoded, (prefix_length + 1).cast("int"), (stop - start).cast("int")
        )
