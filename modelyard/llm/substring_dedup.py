"""Corpus-wide exact substring deduplication using partitioned suffix trees.

Most suffixes branch off near the root and cannot be part of a long repeat. To filter them out
before the shuffle, each window is assigned an anchor (minimizer): its word n-gram with the lowest
hash. Identical windows have identical anchors, so a window with a unique anchor needs no leaf.
Anchors are only a prefilter; duplicates are detected by comparing the actual words.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.llm.frames import (
    pack_row,
    column,
    map_texts,
    settle,
    unpack_row,
    with_outputs,
)
from modelyard.llm.kernels import as_bytes, list_positions, concat_ranges, runs
from modelyard.llm.suffix_trees import SuffixForest
from modelyard.llm.words import Words, shingle_hashes
from modelyard.operators.tasks import repartition_by_keys

ANCHOR_WORDS = 8

# Average and maximum number of windows per passage. Passages use content-defined chunking so that
# duplicates are split at the same boundaries.
USUAL_WINDOWS, MOST_WINDOWS = 32, 128

_DOCUMENT_KEY = ["doc", "version"]
_PASSAGE_KEY = [*_DOCUMENT_KEY, "start"]
_POSITION_SCHEMA = "doc long, version long, start int"
_MAX_ID = (1 << 63) - 1
_DEDUPLICATED_SCHEMA = "text string, n_words long, n_removed long, spans array<struct<start: int, words: int>>"


def _extract_anchors(min_words: int, texts: pa.Array, *keys: pa.Array) -> tuple:
    """Return each anchor with the span of window start positions that map to it."""
    words = Words.of(as_bytes(texts))
    size = min(ANCHOR_WORDS, min_words)
    hashes = shingle_hashes(words.hashes(), size)
    # Pack the position into the low 32 bits so that the minimum also gives the argmin.
    minimizers = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    for _ in range(min_words - size):
        minimizers = np.minimum(minimizers[:-1], minimizers[1:])
    text_idx, first_word = words.windows(min_words)
    anchor_pos = minimizers[first_word].astype(np.uint32)
    run_starts, counts = runs(anchor_pos)
    text_idx, offset = (
        text_idx[run_starts],
        first_word[run_starts] - words.offsets[text_idx[run_starts]],
    )
    return (
        hashes[anchor_pos[run_starts]].view(np.int64),
        *(key.take(text_idx) for key in keys),
        offset,
        counts,
    )


def _span_mask(words: Words, spans: pa.Array) -> np.ndarray:
    """Return a boolean mask of the words covered by any of their text's spans."""
    flat_spans = spans.flatten()
    starts = words.offsets[np.asarray(spans.value_parent_indices())] + flat_spans.field(
        "start"
    )
    mask = np.zeros(len(words.starts), bool)
    mask[concat_ranges(starts, np.asarray(flat_spans.field("words")))] = True
    return mask


def _extract_passages(
    min_words: int, texts: pa.Array, unique: pa.Array, *keys: pa.Array
) -> tuple:
    """Return passages that cover each window starting outside the `unique` spans exactly once."""
    words = Words.of([b" ".join(text.split()) for text in as_bytes(texts)])
    text_idx, first_word = words.windows(min_words)
    is_candidate = ~_span_mask(words, unique)[first_word]
    text_idx, first_word = text_idx[is_candidate], first_word[is_candidate]
    hashes = shingle_hashes(words.hashes(), min(ANCHOR_WORDS, min_words))
    chunk_ids = np.cumsum(hashes[first_word] % USUAL_WINDOWS == 0)
    _, run_lengths = runs(
        first_word - np.arange(len(first_word)) + text_idx + chunk_ids
    )
    passage_starts = np.flatnonzero(list_positions(run_lengths) % MOST_WINDOWS == 0)
    sizes = np.diff(passage_starts, append=len(first_word)) + min_words - 1
    text_idx, first_word = text_idx[passage_starts], first_word[passage_starts]
    doc_id, version, start = (np.asarray(key)[text_idx] for key in keys)
    return (
        words.excerpts(first_word, sizes),
        doc_id,
        version,
        start + first_word - words.offsets[text_idx],
        sizes,
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> tuple:
    """Remove the words in `spans`. Return the texts, word and removed counts, and merged spans."""
    originals = as_bytes(texts)
    words = Words.of(originals)
    removed = np.flatnonzero(_span_mask(words, spans))
    text_idx = np.searchsorted(words.offsets, removed, side="right") - 1
    run_starts, sizes = runs(removed - np.arange(len(removed)) + text_idx)
    first_word = removed[run_starts]
    bounds = np.searchsorted(text_idx[run_starts], np.arange(len(texts) + 1))

    deduplicated, position = [], 1
    for row, original in enumerate(originals):
        segments, end = [], position + len(original)
        for span_idx in range(bounds[row], bounds[row + 1]):
            segment = words.data[position : words.starts[first_word[span_idx]]]
            next_word = first_word[span_idx] + sizes[span_idx]
            is_tail = next_word == words.offsets[row + 1]
            segments.append(segment.rstrip() if is_tail else segment)
            position = end if is_tail else words.starts[next_word]
        deduplicated.append(b"".join([*segments, words.data[position:end]]))
        position = end + 1

    starts = first_word - words.offsets[text_idx[run_starts]]
    merged_spans = pa.StructArray.from_arrays([starts, sizes], ["start", "words"])
    return (
        pa.array(deduplicated, pa.binary(), mask=np.asarray(texts.is_null())).view(
            pa.string()
        ),
        words.counts,
        np.bincount(text_idx, minlength=len(texts)),
        pa.ListArray.from_arrays(bounds.astype(np.int32), merged_spans),
    )


def _collect_spans(spans: DataFrame, keys: list[str], start_column: str) -> DataFrame:
    """Collect each text's spans into an array, whose size is bounded by the text's word count."""
    span = F.struct(F.col(start_column).alias("start"), "words")
    return (
        repartition_by_keys(spans, keys)
        .groupBy(*keys)
        .agg(F.collect_list(span).alias("spans"))
    )


def _find_candidate_passages(min_words: int, texts: DataFrame) -> DataFrame:
    """Filter documents or passages down to the windows whose anchor occurs more than once."""
    keys = [key for key in _PASSAGE_KEY if key in texts.columns]
    position_cols = *_DOCUMENT_KEY, "start" if "start" in keys else F.lit(0)
    schema = f"anchor long, {_POSITION_SCHEMA}, offset int, words int"
    anchors = map_texts(
        texts.select("text", *position_cols),
        partial(_extract_anchors, min_words),
        schema,
    )
    agg_exprs = (F.min(name).alias(name) for name in (*keys, "offset", "words"))
    unique = (
        anchors.groupBy("anchor")
        .agg(F.count("*").alias("n"), *agg_exprs)
        .filter("n = 1")
    )
    unique = settle(_collect_spans(unique, keys, "offset"))
    texts = (
        repartition_by_keys(texts, keys).dropDuplicates(keys).join(unique, keys, "left")
    )
    kernel = partial(_extract_passages, min_words)
    schema = f"text binary, {_POSITION_SCHEMA}, words int"
    return settle(
        map_texts(texts.select("text", "spans", *position_cols), kernel, schema)
    )


def remove_duplicate_substrings(
    docs: DataFrame,
    min_words: int = 20,
    id_column: str = "doc_id",
    text_column: str = "text",
    group_words: int = 3_000_000,
) -> DataFrame:
    """Remove every window of `min_words` words that duplicates an earlier window.

    Windows are ordered by document id, then by position. Duplicates are detected on the original
    input, so first occurrences are kept. Returns every row with its deduplicated text (whitespace
    between retained words is preserved), plus `n_words`, `n_removed` and `removed_spans`, the
    maximal removed spans as (`start`, `words`). These replace input columns with the same names.

    Null text has no words and stays null. Rows with the same id and text are treated as one
    document and get the same result. Null ids sort last, and different texts with the same id are
    ordered by hash. Long texts are not truncated, and empty input returns an empty DataFrame.

    Each task builds subtrees over about `group_words` words. If the suffixes exceed roughly three
    times the corpus size, their groups are processed in sequential batches, so disk usage does not
    depend on the amount of duplication. Neither affects the result.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    text = column(text_column).cast("string")
    doc_id = F.coalesce(column(id_column).cast("long"), F.lit(_MAX_ID))
    packed = pack_row(docs, doc=doc_id, version=F.xxhash64(text))
    text = F.col("row")[text_column].cast("string")
    texts = packed.select(text.alias("text"), *_DOCUMENT_KEY)

    corpus_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    forest = SuffixForest(
        min_words, group_words, wave_words=max(corpus_bytes // 2, 8 * group_words)
    )
    spans = forest.repeats(texts, partial(_find_candidate_passages, min_words))
    spans = _collect_spans(spans, _DOCUMENT_KEY, "start")

    deduplicated = with_outputs(
        packed.join(spans, _DOCUMENT_KEY, "left"),
        _remove_spans,
        _DEDUPLICATED_SCHEMA,
        [text, F.col("spans")],
    )
    deduplicated = deduplicated.withColumn(
        "row", F.col("row").withField(f"`{text_column}`", F.col("text"))
    )
    return unpack_row(
        deduplicated,
        n_words=F.col("n_words"),
        n_removed=F.col("n_removed"),
        removed_spans=F.col("spans"),
    )
