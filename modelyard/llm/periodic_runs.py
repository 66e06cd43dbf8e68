"""Detection of consecutively repeated word sequences, which are common in degenerate generated text.

A run is a maximal periodic span: no adjacent word extends it with the same smallest period. All
texts in a batch share one enhanced suffix array, with disjoint word ids per text. Words are compared
by value rather than by hash, and periods are unbounded. No shuffle is required.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.llm.frames import column, with_outputs
from modelyard.llm.kernels import as_bytes, sizes_to_offsets, list_parent_indices
from modelyard.llm.suffix_arrays import SuffixArray
from modelyard.llm.words import Words

RUN_FIELDS = ("start", "length", "period")

# Suffix arrays have a random access pattern, so they are fastest when they fit in the CPU cache.
SLICE_BYTES = 1 << 18


def _find_periodic_runs(words: Words, min_length: int, min_repeats: int) -> np.ndarray:
    """Return the start word, length and period of qualifying runs, sorted by start and period."""
    offsets = np.append(np.column_stack([words.starts, words.ends]), len(words.data))
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(words.data)]
    words_and_gaps = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
    word_idx = np.arange(len(words.starts))
    vocab_ids = np.asarray(
        words_and_gaps.take(2 * word_idx).dictionary_encode().indices
    )

    text_idx = list_parent_indices(words.counts)
    positions = word_idx + text_idx + 1
    sequence = -1 - np.arange(len(word_idx) + len(words.offsets))
    sequence[positions] = text_idx * len(word_idx) + vocab_ids
    start, length, period = runs = SuffixArray.of(sequence).maximal_runs()
    start[:] = np.searchsorted(positions, start)
    order = np.lexsort((period, start))
    return runs[
        :, order[(length >= np.maximum(min_length, min_repeats * period))[order]]
    ]


def _collapse_runs(texts: list[bytes], words: Words, runs: np.ndarray) -> list[bytes]:
    """Return the texts with each run truncated to its first period."""
    start, length, period = runs
    text_idx = np.searchsorted(words.offsets, start, side="right") - 1
    offset = sizes_to_offsets([len(text) + 1 for text in texts])[text_idx] + 1
    spans = (
        text_idx,
        words.ends[start + period - 1] - offset,
        words.ends[start + length - 1] - offset,
    )
    segments, cursors = {}, {}
    for row, begin, end in sorted(np.transpose(spans).tolist()):
        segments.setdefault(row, []).append(texts[row][cursors.get(row, 0) : begin])
        cursors[row] = max(cursors.get(row, 0), end)
    return [
        b"".join([*segments[row], text[cursors[row] :]]) if row in segments else text
        for row, text in enumerate(texts)
    ]


def find_runs(
    docs: DataFrame,
    min_length: int = 6,
    min_repeats: int = 4,
    text_column: str = "text",
) -> DataFrame:
    """Add `n_words`, `runs` and `collapsed` columns, replacing input columns with the same names.

    A run qualifies if it has at least `min_length` words and `min_repeats` full periods. Each has a
    `start` (zero-based word index), `length` and `period`. Runs are sorted by start, then period,
    and may overlap. `collapsed` drops every word of a run after its first period, along with the
    preceding whitespace; all other formatting is preserved.

    Null and empty texts have no words or runs, and collapse to an empty string. Long texts are not
    truncated. Duplicate rows are preserved, and empty input returns an empty DataFrame.
    """
    if min_repeats < 2:
        raise ValueError("a run has at least two periods")

    def kernel(texts: pa.Array) -> tuple:
        texts = as_bytes(texts)
        words = Words.of(texts)
        start, length, period = runs = _find_periodic_runs(
            words, min_length, min_repeats
        )
        offsets = np.searchsorted(start, words.offsets)
        relative_start = start - words.offsets[:-1].repeat(np.diff(offsets))
        structs = pa.StructArray.from_arrays(
            [relative_start, length, period], RUN_FIELDS
        )
        collapsed = pa.array(_collapse_runs(texts, words, runs), pa.binary()).view(
            pa.string()
        )
        return (
            words.counts,
            pa.ListArray.from_arrays(offsets.astype(np.int32), structs),
            collapsed,
        )

    schema = "n_words long, runs array<struct<start long, length long, period long>>"
    text = column(text_column).cast("string")
    return with_outputs(
        docs, kernel, f"{schema}, collapsed string", [text], SLICE_BYTES
    )


def most_repeated_run(runs: Column) -> Column:
    """Return the run with the highest exact length/period ratio (first on ties, null if none)."""

    def max_by_repeats(best: Column, run: Column) -> Column:
        has_more_repeats = (
            run["length"] * best["period"] > best["length"] * run["period"]
        )
        return F.when(has_more_repeats, run).otherwise(best)

    return F.aggregate(runs, F.get(runs, 0), max_by_repeats)
