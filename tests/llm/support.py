"""Synthetic texts and vectors, and brute-force reference implementations, for the corpus tests."""

import hashlib
import random
import re
from collections.abc import Iterable, Sequence

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string"
EMBEDDING_SCHEMA = "vec_id long, embedding array<float>"


def create_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_sql(sql: str, **tables: DataFrame | pa.Table) -> pa.Table:
    with duckdb.connect() as connection:
        for name, table in tables.items():
            connection.register(
                name, table.toArrow() if isinstance(table, DataFrame) else table
            )
        return connection.sql(sql).to_arrow_table()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(rng: random.Random, count: int, vocab_size: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def reference_connected_components(
    ids: Sequence[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in ids}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def sha256(text: str | bytes) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def leaf_of(fields: Iterable) -> str:
    return sha256(
        "".join("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields)
    )


def merkle_tree(
    hashes: list[str], arity: int
) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the Merkle root and each leaf's proof: its left and right siblings at every level."""
    if len(hashes) == 1:
        return hashes[0], [[]]
    groups = [hashes[start : start + arity] for start in range(0, len(hashes), arity)]
    root, parent_paths = merkle_tree(
        [sha256("".join(group)) for group in groups], arity
    )
    return root, [
        [("".join(group[:i]), "".join(group[i + 1 :])), *path]
        for group, path in zip(groups, parent_paths)
        for i in range(len(group))
    ]


def merkle_proofs(rows: Iterable[tuple], arity: int = 2) -> list[tuple]:
    """Return (key, leaf, subroot, root, proof) in manifest order for (shard, key, leaf) rows."""
    shards = {}
    for shard, key, leaf in sorted(
        rows, key=lambda row: [(v is not None, v) for v in row]
    ):
        shards.setdefault(shard, []).append((key, leaf))
    trees = [
        merkle_tree([leaf for _, leaf in members], arity) for members in shards.values()
    ]
    root, subroot_paths = merkle_tree([subroot for subroot, _ in trees], arity)
    return [
        (key, leaf, subroot, root, path + subroot_path)
        for members, (subroot, paths), subroot_path in zip(
            shards.values(), trees, subroot_paths
        )
        for (key, leaf), path in zip(members, paths)
    ]


def root_from_proof(leaf: str, proof: Iterable[tuple[str, str]]) -> str:
    for left, right in proof:
        leaf = sha256(left + leaf + right)
    return leaf


def periodic_runs(
    words: Sequence, min_length: int = 6, min_repeats: int = 4
) -> list[tuple]:
    """Return (start, length, period) for each periodic run, trying every period at every word."""
    codes = np.unique(np.array(words, object), return_inverse=True)[1]
    min_periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        matches = np.concatenate([[False], codes[period:] == codes[:-period], [False]])
        spans = np.flatnonzero(np.diff(matches)).reshape(-1, 2) + [0, period]
        is_long_enough = np.diff(spans).ravel() >= max(min_length, min_repeats * period)
        for start, stop in spans[is_long_enough].tolist():
            min_periods.setdefault((start, stop - start), period)
    return sorted(
        ((*span, period) for span, period in min_periods.items()),
        key=lambda run: run[::2],
    )


def collapsed(words: Sequence[str], runs: Iterable[tuple]) -> list[str]:
    drop_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return [word for i, word in enumerate(words) if i not in drop_indices]
