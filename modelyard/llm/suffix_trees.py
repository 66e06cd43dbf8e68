"""A word-level suffix tree, built as independent subtrees that each fit in a task's memory.

The tree is partitioned vertically (Mansour et al., "ERA", 2011): a prefix shared by too many
suffixes is extended until its count is within the limit, and prefixes are then packed into groups.
A group's subtrees are stored as sorted leaves plus the depth of the node joining adjacent leaves.

Input rows are passages with columns `text, doc, version, start, words`. Each holds `words` words
from word offset `start` of a document, each followed by one space. `doc, version, start` also
defines the corpus order.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.functions.draws import mix_hash64
from modelyard.limits import BROADCAST_BYTES
from modelyard.llm.frames import SLICE_BYTES, map_texts, settle
from modelyard.llm.kernels import GOLDEN_RATIO_64, as_bytes, search_sorted_keys, runs
from modelyard.llm.words import Words
from modelyard.operators.tasks import repartition_by_block

# Maximum fraction of a group that one prefix may fill, so hash-partitioned groups stay balanced.
PREFIX_SHARE = 1 / 8

# Minimum leaves per input slice and group for compression to outweigh the IPC header overhead.
LEAVES_PER_PACK = 32

_LEAF_SCHEMA = (
    "text binary, doc long, version long, start int, words int, sliced boolean"
)
_MATCH_SCHEMA = (
    "text binary, doc long, version long, start int, words int, repeated boolean"
)

LeafKind = Literal["passages", "suffixes", "slice_winners"]


@dataclass(frozen=True)
class Prefixes:
    """The prefixes that are too frequent for one group.

    `frequent[i]` holds the sorted hashes of the frequent prefixes of `lengths[i]` words. Prefixes
    of the maximum length cannot be extended, so their suffixes are salted into `slices` buckets.

    Each list holds at most the `room` most frequent prefixes. If it is full, unlisted prefixes are
    treated like the least frequent listed one, which costs more work but keeps all subtrees small.
    """

    lengths: tuple[int, ...]
    frequent: tuple[np.ndarray, ...] = ()
    slices: np.ndarray | None = None
    room: float = math.inf

    @classmethod
    def count(
        cls,
        passages: DataFrame,
        depth: int,
        group_words: int,
        leaf_kind: LeafKind = "suffixes",
    ) -> "Prefixes":
        """Count the prefixes of all leaves, with one pass per required prefix length."""
        prefixes = cls((*(length for length in (1, 2, 4, 8) if length < depth), depth))
        limit = math.ceil(PREFIX_SHARE * group_words / depth)
        capacity = BROADCAST_BYTES.get(passages.sparkSession) // (
            8 * (len(prefixes.lengths) + 1)
        )
        capacity = max(capacity, 1)
        for length in prefixes.lengths:
            text = F.col("text")
            count_fn = partial(prefixes._tally, depth)
            if leaf_kind == "passages":
                text = F.substring_index(text, " ", length)
                count_fn = partial(prefixes._tally, length)
            counts = map_texts(
                passages.select(text), count_fn, "prefix long, n long", 2 * SLICE_BYTES
            )
            counts = (
                counts.groupBy("prefix")
                .agg(F.sum("n").alias("n"))
                .filter(F.col("n") > limit)
            )
            top_prefixes = (
                counts.orderBy(F.desc("n"), "prefix").limit(capacity).toArrow()
            )
            if not len(top_prefixes):
                break
            hashes = np.asarray(top_prefixes["prefix"]).view(np.uint64)
            order = np.argsort(hashes)
            slices = (
                -(-np.asarray(top_prefixes["n"])[order] // limit)
                if length == depth
                else None
            )
            prefixes = cls(
                prefixes.lengths, (*prefixes.frequent, hashes[order]), slices, capacity
            )
        return prefixes

    def _tally(self, min_words: int, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return prefix hashes and their counts for the next uncounted prefix length."""
        words = Words.of(as_bytes(texts))
        keys, frequent_idx = self._follow(words, words.windows(min_words)[1])
        return np.unique(keys[frequent_idx].view(np.int64), return_counts=True)

    def _follow(
        self, words: Words, first_word: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return prefix hashes and indices of suffixes whose counted prefixes are all frequent."""
        hashes = words.hashes()
        keys = np.zeros(len(first_word), np.uint64)
        active = np.arange(len(first_word))
        hashed_words = 0
        for level, length in enumerate(self.lengths[: len(self.frequent) + 1]):
            key, start = keys[active], first_word[active]
            for offset in range(hashed_words, length):
                key = key * GOLDEN_RATIO_64 + hashes[start + offset]
            keys[active], hashed_words = key, length
            if level < len(self.frequent) and len(self.frequent[level]) < self.room:
                active = active[search_sorted_keys(self.frequent[level], key)[1]]
        return keys, active

    def subtrees(
        self, words: Words, first_word: np.ndarray, salt: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each suffix's subtree hash and whether that subtree is split by salting."""
        keys, frequent_idx = self._follow(words, first_word)
        is_salted = np.zeros(len(first_word), bool)
        if self.slices is not None:
            index, is_listed = search_sorted_keys(self.frequent[-1], keys[frequent_idx])
            num_buckets = np.where(is_listed, self.slices[index], self.slices.min())
            keys[frequent_idx] += mix_hash64(salt[frequent_idx]) % num_buckets.astype(
                np.uint64
            )
            is_salted[frequent_idx] = True
        return mix_hash64(keys), is_salted


def branch_depths(texts: pa.Array, lengths: np.ndarray) -> np.ndarray:
    """Return the depth, in words, of the lowest common ancestor of adjacent sorted leaves."""
    min_lengths = np.minimum(lengths[:-1], lengths[1:])
    is_equal = pc.equal(texts[:-1], texts[1:])
    depths, active, depth = (
        min_lengths * is_equal,
        np.flatnonzero(pc.invert(is_equal)),
        0,
    )
    words = pc.split_pattern(texts, " ")
    starts, words = np.asarray(words.offsets), words.flatten()
    while len(active):
        left, right = (
            words.take(starts[leaf] + depth) for leaf in (active, active + 1)
        )
        active, depth = active[pc.equal(left, right)], depth + 1
        depths[active] = depth
        active = active[min_lengths[active] > depth]
    return depths


def repeat_lengths(depths: np.ndarray, ranks: np.ndarray, min_depth: int) -> np.ndarray:
    """Return the depth of each sorted leaf's deepest ancestor that also has an earlier leaf.

    `ranks` gives the corpus order of the leaves. That ancestor represents the longest prefix of the
    suffix that occurred earlier, i.e. a repeat that cannot be extended. Nodes shallower than
    `min_depth` are skipped and count as 0.
    """
    lengths = np.zeros(len(ranks), np.int64)
    pairs = np.flatnonzero(depths >= min_depth)
    while len(pairs):
        # Consecutive leaf pairs that join at this depth or deeper belong to one node's subtree.
        depth = depths[pairs].min()
        nodes, sizes = runs(pairs - np.arange(len(pairs)))
        min_rank = np.minimum.reduceat(
            np.minimum(ranks[pairs], ranks[pairs + 1]), nodes
        ).repeat(sizes)
        for leaves in (pairs, pairs + 1):
            lengths[leaves[ranks[leaves] > min_rank]] = depth
        pairs = pairs[depths[pairs] > depth]
    return lengths


def _pack_leaves(leaves: pa.Table) -> bytes:
    """Serialize leaves as compressed Arrow IPC for the shuffle, since suffixes overlap heavily."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    options.use_threads = False
    with pa.ipc.new_stream(sink, leaves.schema, options=options) as writer:
        writer.write_table(leaves)
    return sink.getvalue().to_pybytes()


def _unpack_leaves(rows: pa.Table) -> pa.Table:
    """Deserialize a group's packed leaves and combine them with its uncompressed rows."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    packs = rows["pack"].drop_null()
    streams = (pa.ipc.open_stream(pack.as_buffer(), options=options) for pack in packs)
    plain_rows = rows.filter(rows["pack"].is_null()).drop_columns(["block", "pack"])
    tables = [plain_rows, *(stream.read_all() for stream in streams)]
    return pa.concat_tables(tables, promote_options="permissive").combine_chunks()


@dataclass(frozen=True)
class SuffixForest:
    """Builds subtrees with about `group_words` words per task and `wave_words` words per shuffle.

    `depth` is the minimum node depth, in words, that counts as a repeat.
    """

    depth: int
    group_words: int
    wave_words: int

    def repeats(
        self, texts: DataFrame, prune: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Return spans `doc, version, start, words` covering exactly the windows seen earlier.

        `prune` splits texts into passages, and may drop windows that occur in them only once.

        The first pass treats each passage as one leaf and finds most repeats at their full length.
        A suffix inside such a repeat is a known duplicate and cannot be a first occurrence, so it
        needs no leaf. The second pass adds a leaf for each remaining suffix, truncated to `depth`
        words. The last pass compares the earliest leaves across each skewed window's salt buckets.
        """
        results = []
        for leaf_kind in ("passages", "suffixes"):
            passages = prune(texts)
            prefixes = Prefixes.count(passages, self.depth, self.group_words, leaf_kind)
            results.append(self._search(passages, prefixes, leaf_kind))
            texts = results[-1].filter("not repeated")
        if prefixes.slices is not None:
            results.append(
                self._search(texts, Prefixes((self.depth,)), "slice_winners")
            )
        return (
            reduce(DataFrame.union, results).filter("repeated").drop("text", "repeated")
        )

    def _search(
        self, passages: DataFrame, prefixes: Prefixes, leaf_kind: LeafKind
    ) -> DataFrame:
        """Run one search pass and return the repeats plus the passages still unresolved."""
        words = F.col("words")
        leaf_words = (
            (words - self.depth + 1) * self.depth if leaf_kind == "suffixes" else words
        )
        total = passages.agg(F.sum(leaf_words)).first()[0] or 1
        groups = math.ceil(total / self.group_words)
        waves = math.ceil(total / self.wave_words)
        inputs = passages.select("text", "doc", "version", "start")

        def search_wave(group_ids: range) -> DataFrame:
            partition_leaves = partial(self._deal, prefixes, leaf_kind, group_ids)
            packs = map_texts(
                inputs, partition_leaves, f"block int, pack binary, {_LEAF_SCHEMA}"
            )
            blocks = repartition_by_block(packs, len(group_ids)).groupBy("block")
            return settle(
                blocks.applyInArrow(
                    lambda rows: self._read(rows, leaf_kind), _MATCH_SCHEMA
                )
            )

        return reduce(
            DataFrame.union,
            (search_wave(range(n, groups, waves)) for n in range(waves)),
        )

    def _deal(
        self,
        prefixes: Prefixes,
        leaf_kind: LeafKind,
        group_ids: range,
        texts: pa.Array,
        *keys: pa.Array,
    ) -> tuple:
        """Partition the passages' leaves by group and pack those that belong to `group_ids`.

        Groups with few leaves are emitted as plain rows, which bounds the overhead for any number
        of groups.
        """
        words = Words.of(as_bytes(texts))
        if leaf_kind == "suffixes":
            passage, first_word = words.windows(self.depth)
            sizes = np.full(len(first_word), self.depth)
        else:
            passage, first_word, sizes = (
                np.arange(len(texts)),
                words.offsets[:-1],
                words.counts,
            )
        doc, version, start = (np.asarray(key)[passage] for key in keys)
        start = start + first_word - words.offsets[passage]
        salt = mix_hash64((doc ^ version).view(np.uint64)) + start.view(np.uint64)
        subtree, is_salted = prefixes.subtrees(words, first_word, salt)
        group = (subtree % group_ids.stop).view(np.int64)
        selected = np.flatnonzero(group % group_ids.step == group_ids.start)
        selected = selected[np.argsort(group[selected], kind="stable")]
        table = pa.table(
            {
                "text": pa.array(
                    words.excerpts(first_word[selected], sizes[selected]),
                    pa.large_binary(),
                ),
                "doc": doc[selected],
                "version": version[selected],
                "start": start[selected].astype(np.int32),
                "words": sizes[selected].astype(np.int32),
                "sliced": is_salted[selected],
            }
        )
        offsets, counts = runs(group[selected])
        to_pack = counts >= LEAVES_PER_PACK
        packs = [
            _pack_leaves(table.slice(*run))
            for run in zip(offsets[to_pack], counts[to_pack])
        ]
        rows = np.append(offsets[to_pack], np.flatnonzero(~to_pack.repeat(counts)))
        plain_rows = table.take(pa.array(rows, mask=np.arange(len(rows)) < len(packs)))
        packs += [None] * (len(rows) - len(packs))
        return (
            group[selected][rows] // group_ids.step,
            packs,
            *(c.combine_chunks() for c in plain_rows),
        )

    def _read(self, packs: pa.Table, leaf_kind: LeafKind) -> pa.Table:
        """Build one group's subtrees and return their repeats and unresolved remainders."""
        tree = _unpack_leaves(packs).sort_by("text")
        texts = tree["text"].combine_chunks()
        doc, version, start, words = (
            np.asarray(tree[name]) for name in ("doc", "version", "start", "words")
        )
        ranks = np.argsort(np.lexsort((start, version, doc)))
        lengths = repeat_lengths(branch_depths(texts, words), ranks, self.depth).astype(
            np.int32
        )

        num_resolved = np.maximum(lengths - self.depth + 1, 0)
        is_pending = words - num_resolved >= self.depth
        if leaf_kind != "passages":
            is_pending &= np.asarray(tree["sliced"])
        matched = np.flatnonzero(lengths)
        pending = np.flatnonzero(is_pending)
        remainders = zip(
            texts.take(pending).to_pylist(), num_resolved[pending].tolist()
        )
        remainders = [text.split(b" ", skipped)[-1] for text, skipped in remainders]
        output_idx = np.concatenate([matched, pending])
        return pa.table(
            {
                "text": pa.array([None] * len(matched) + remainders, pa.binary()),
                "doc": doc[output_idx],
                "version": version[output_idx],
                "start": np.concatenate(
                    [start[matched], (start + num_resolved)[pending]]
                ),
                "words": np.concatenate(
                    [lengths[matched], (words - num_resolved)[pending]]
                ),
                "repeated": np.arange(len(output_idx)) < len(matched),
            }
        )
