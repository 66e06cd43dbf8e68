"""Word and label vocabularies, and the encodings built on them.

Vocabularies are DataFrames because their size grows with the data.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.functions.arrays import indicators, pad_sequence, positions, zeros
from modelyard.functions.matrices import flatten_lists, to_lists
from modelyard.functions.numeric import EPSILON, hash_bucket
from modelyard.operators.columns import schema_string
from modelyard.operators.joins import lookup_join
from modelyard.operators.ranking import add_sequential_ids
from modelyard.operators.tasks import map_cogroups
from modelyard.session import get_parallelism, materialize

# Up to this many labels are inlined in the query plan as literals, avoiding a join and a shuffle.
INLINE_LABELS = 256

# Target block size, counted as input tokens plus output vector elements.
VALUES_PER_BLOCK = 6_000_000


def _first_seen(key: str) -> Column:
    """Return the minimum (`key`, `position`), packed into one number to allow hash aggregation."""
    packed = F.col(key).cast("decimal(19,0)") * (1 << 31) + F.col("position")
    return F.min(packed).alias("first_seen")


def word_index(documents: DataFrame, key: str) -> DataFrame:
    """Index words in `tokens` from 1 by descending count `n`, breaking ties by first occurrence."""
    # A plain explode would make Catalyst tokenize each text a second time, to skip empty ones.
    words = documents.select(
        key, F.posexplode_outer("tokens").alias("position", "word")
    )
    counts = (
        words.dropna().groupBy("word").agg(F.count("*").alias("n"), _first_seen(key))
    )
    indexed = add_sequential_ids(counts, [F.desc("n"), "first_seen"], "word_no")
    return indexed.select("word", "word_no", "n")


def index_labels_by_appearance(df: DataFrame, labels_col: str, key: str) -> DataFrame:
    """Index labels from 0 by first occurrence, including occurrence and document counts."""
    occurrences = df.select(
        key, labels_col, F.posexplode(labels_col).alias("position", "label")
    )
    is_first_in_row = (
        F.array_position(labels_col, F.col("label")) == F.col("position") + 1
    )
    counts = occurrences.groupBy("label").agg(
        F.count("*").alias("n_occurrences"),
        F.count_if(is_first_in_row).alias("n_documents"),
        _first_seen(key),
    )
    return add_sequential_ids(counts, ["first_seen"], "index", start=0).drop(
        "first_seen"
    )


def index_sorted_labels(df: DataFrame, labels_col: str) -> DataFrame:
    """Assign each distinct `label` a zero-based `index` in code point order."""
    distinct_labels = df.select(F.explode(labels_col).alias("label")).distinct()
    return add_sequential_ids(distinct_labels, ["label"], "index", start=0)


def multi_hot_encode(
    df: DataFrame, labels_col: str, vocabulary: DataFrame, key: str, output_col: str
) -> DataFrame:
    """Add `output_col`, a multi-hot vector over a stored vocabulary; duplicates count once."""
    entries = vocabulary.select("index", "label").take(INLINE_LABELS + 1)
    if len(entries) <= INLINE_LABELS:
        ordered_labels = F.lit([entry.label for entry in sorted(entries)]).cast(
            "array<string>"
        )
        return df.withColumn(output_col, indicators(F.col(labels_col), ordered_labels))
    occurrences = df.select(key, F.explode_outer(labels_col).alias("label"))
    indexed = lookup_join(
        occurrences, vocabulary.select("label", "index"), ["label"], [key]
    )
    encoding = indicators(F.collect_list("index"), positions(vocabulary.count()))
    return df.join(indexed.groupBy(key).agg(encoding.alias(output_col)), key)


def select_labels_above_threshold(
    df: DataFrame, scores_col: str, vocabulary: DataFrame, key: str, threshold: float
) -> DataFrame:
    """Keep the scores above `threshold` and add their `labels` from a stored vocabulary."""

    def index_if_above_threshold(score: Column, index: Column) -> Column:
        return F.when(
            score > threshold, F.struct(index.alias("index"), score.alias("score"))
        )

    filtered = materialize(
        df.withColumn(
            scores_col,
            F.array_compact(F.transform(scores_col, index_if_above_threshold)),
        )
    )
    exploded = filtered.select(key, F.inline(scores_col))
    labelled = lookup_join(
        exploded, vocabulary.select("index", "label"), ["index"], [key], "inner"
    )
    labels = F.sort_array(F.collect_list(F.struct("index", "label")))["label"]
    joined = filtered.join(
        labelled.groupBy(key).agg(labels.alias("labels")), key, "left"
    )
    empty_labels = F.array().cast("array<string>")
    return joined.withColumns(
        {
            "labels": F.coalesce("labels", empty_labels),
            scores_col: F.col(scores_col).score,
        }
    )


def encode_sequences(
    documents: DataFrame, word_index: DataFrame, key: str, length: int
) -> DataFrame:
    """Replace `tokens` with `word_nos`, the last `length` known word ids, left-padded with 0.

    `word_index` is a stored `word_index` table. Out-of-vocabulary words are dropped and
    counted in `n_unknown`.
    """
    passthrough_cols = [column for column in documents.columns if column != "tokens"]
    words = documents.select(
        *passthrough_cols, F.posexplode_outer("tokens").alias("position", "word")
    )
    indexed = lookup_join(
        words, word_index.select("word", "word_no"), ["word"], [key, "position"]
    )
    known_words = F.collect_list(
        F.when(F.isnotnull("word_no"), F.struct("position", "word_no"))
    )
    return indexed.groupBy(*passthrough_cols).agg(
        (F.count("word") - F.count("word_no")).cast("int").alias("n_unknown"),
        pad_sequence(F.sort_array(known_words)["word_no"], length).alias("word_nos"),
    )


def embedding_table(word_index: DataFrame, vectors: DataFrame, width: int) -> DataFrame:
    """Look up each indexed word's `vec`, using zeros for missing embeddings and for padding."""
    padding = word_index.sparkSession.range(1).select(F.col("id").alias("word_no"))
    words = word_index.select("word_no", "word").join(
        vectors.select("word", "vec"), "word", "left"
    )
    return words.unionByName(padding, allowMissingColumns=True).select(
        "word_no",
        "word",
        F.isnotnull("vec").alias("found"),
        F.coalesce(F.col("vec").cast("array<float>"), zeros(width, "float")).alias(
            "vec"
        ),
    )


def _average_block(documents: pa.Table, vectors: pa.Table, width: int) -> pa.Table:
    vectors = vectors.drop_null().sort_by("word")
    embeddings = flatten_lists(vectors["vec"]).astype(float).reshape(-1, width)
    token_ids = np.asarray(
        pc.index_in(pc.list_flatten(documents["tokens"]), vectors["word"]).fill_null(-1)
    )
    lengths = np.asarray(pc.list_value_length(documents["tokens"]))
    known_ids = [ids[ids >= 0] for ids in np.split(token_ids, lengths.cumsum()[:-1])]
    # Sum in alphabetical order so the result is independent of word order and block assignment.
    token_counts = (np.unique(ids, return_counts=True) for ids in known_ids)
    sums = np.array([counts @ embeddings[ids] for ids, counts in token_counts])
    means = sums / np.maximum(lengths, 1)[:, None]
    return (
        documents.append_column("n_tokens", [lengths])
        .append_column("n_known", [list(map(len, known_ids))])
        .append_column("vec", to_lists(np.where(np.abs(means) < EPSILON, 0, means)))
    )


def embed_documents(
    documents: DataFrame, vectors: DataFrame, key: str, width: int
) -> DataFrame:
    """Replace `tokens` with `vec`, their mean word embedding; unknown words count as zero vectors.

    Joining a vector to every token would shuffle hundreds of times the size of the text. Instead,
    each block of documents receives one copy of each vector it needs, which also avoids key skew
    from frequent words.
    """
    num_values = documents.agg(F.sum(F.size("tokens") + width)).first()[0] or 0
    num_blocks = max(
        get_parallelism(documents.sparkSession),
        math.ceil(num_values / VALUES_PER_BLOCK),
    )
    bucketed = documents.withColumn("block", hash_bucket(num_blocks, key))
    block_words = bucketed.select(
        "block", F.explode_outer("tokens").alias("word")
    ).distinct()
    block_vectors = block_words.join(vectors.select("word", "vec"), "word", "left")
    passthrough_schema = schema_string(
        documents, [column for column in documents.columns if column != "tokens"]
    )
    schema = f"{passthrough_schema}, n_tokens int, n_known int, vec array<double>"
    return map_cogroups(
        bucketed,
        block_vectors,
        ["block"],
        partial(_average_block, width=width),
        schema,
        num_blocks,
    )
