"""Skip-gram word vectors with negative sampling, stored in a partitioned table.

The skip-gram objective depends only on co-occurrence counts, so word pairs are counted once and
partitioned into blocks by their first word. In each pass, a block receives the vectors it needs
and updates those of its own words. Words are grouped into small cohorts, which stay in one block
and share negatives, resampled every pass from the whole vocabulary in proportion to count^(3/4).
A negative's vector is therefore shuffled once for a whole cohort. No single task's state grows
with the vocabulary, and the result does not depend on the partitioning.

Vectors are replicated to every block that needs them. If holding all pairs in memory would take
many blocks, a few larger blocks hold only the vectors and stream the pairs instead.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.functions.arrays import positions
from modelyard.functions.draws import uniform_draws
from modelyard.functions.matrices import flatten_lists, to_lists, to_matrix
from modelyard.functions.numeric import hash_bucket, random_uniform
from modelyard.limits import GROUP_ROWS
from modelyard.operators.joins import lookup_join
from modelyard.operators.sampling import sample_by_weight
from modelyard.operators.statistics import mean_vector
from modelyard.operators.tasks import make_schema_caster, map_blocks
from modelyard.session import (
    limit_arrow_batch_size,
    get_parallelism,
    fixed_plans,
    materialize,
    settle,
)

# Sentinel `turn` for a route that applies to every pass rather than a single one.
ALL_PASSES = -1

# Number of AdaGrad steps over all of a word's pairs in each pass.
STEPS_PER_PASS = 3

# Number of pairs whose vectors a task holds in memory at a time.
PAIRS_PER_BATCH = 4096

# Pairs per block, as a multiple of `GROUP_ROWS`, since a pair is far smaller than a word's vectors.
BLOCK_GROUPS = 64

# Vectors per streamed block, as a multiple of `GROUP_ROWS`. It holds no pairs and each vector once.
STREAMED_GROUPS = 4

VECTOR_COLUMNS = "id bigint, slices int, vec array<float>"


@dataclass(frozen=True)
class SkipGram:
    """Training settings; words that occur fewer than `min_count` times get no vector.

    A word that may have more than `slice_pairs` distinct neighbours is trained on random subsets
    of them in separate tasks, and the results are averaged. In each pass, `noise_words` samples
    approximate the `negatives` of all a word's pairs and are shared by about `cohort_words` words.
    """

    width: int = 100
    window: int = 5
    min_count: int = 10
    negatives: int = 10
    noise_words: int = 32
    cohort_words: int = 8
    passes: int = 5
    rate: float = 0.07
    slice_pairs: int = 100_000
    seed: int = 1


def count_words(lines: DataFrame, min_count: int) -> DataFrame:
    """Return each `word` occurring at least `min_count` times in `words`, with its count `n`."""
    # A plain explode would make Catalyst split each line a second time to filter out empty ones.
    words = lines.select(F.explode_outer("words").alias("word"))
    counts = words.dropna().groupBy("word").agg(F.count("*").alias("n"))
    return counts.where(F.col("n") >= min_count)


def _first_block_count_within_limit(
    block_counts: Sequence[int],
    max_vectors: int,
    vocabulary: DataFrame,
    max_neighbours: Column,
    settings: SkipGram,
) -> int | None:
    """Return the first block count with at most `max_vectors` expected per block, or None."""
    n_references = max_neighbours + settings.noise_words / settings.cohort_words
    size_exprs = [
        F.sum(F.least(n_references / count, F.lit(1.0))) for count in block_counts
    ]
    sizes = vocabulary.agg(*size_exprs).first() if block_counts else ()
    return next(
        (
            count
            for count, size in zip(block_counts, sizes)
            if (size or 0) <= max_vectors
        ),
        None,
    )


def block_count(
    vocabulary: DataFrame, max_neighbours: Column, settings: SkipGram
) -> int:
    """Choose a block count that limits vector replication while fitting each block in a task.

    `max_neighbours` is a per-word upper bound. The target is at most `GROUP_ROWS` expected vectors
    per block.
    """
    spark = vocabulary.sparkSession
    n_groups = (vocabulary.agg(F.sum(max_neighbours)).first()[0] or 0) / GROUP_ROWS.get(
        spark
    )
    sizes = (BLOCK_GROUPS >> shift for shift in range(BLOCK_GROUPS.bit_length()))
    block_counts = sorted(
        {max(get_parallelism(spark), math.ceil(n_groups / size)) for size in sizes}
    )
    n_blocks = _first_block_count_within_limit(
        block_counts, GROUP_ROWS.get(spark), vocabulary, max_neighbours, settings
    )
    return n_blocks or block_counts[-1]


def streamed_block_count(
    vocabulary: DataFrame,
    max_neighbours: Column,
    settings: SkipGram,
    n_in_memory_blocks: int,
) -> int | None:
    """Return the streamed block count if at most half of `n_in_memory_blocks`, otherwise None."""
    spark = vocabulary.sparkSession
    block_counts = [
        get_parallelism(spark) << shift
        for shift in range(
            (n_in_memory_blocks // 2 // get_parallelism(spark)).bit_length()
        )
    ]
    max_vectors = STREAMED_GROUPS * GROUP_ROWS.get(spark)
    return _first_block_count_within_limit(
        block_counts, max_vectors, vocabulary, max_neighbours, settings
    )


def _assign_block(id_col: str, n_cohorts: int, n_blocks: int) -> Column:
    return (hash_bucket(n_cohorts, id_col) + F.col("slice")) % n_blocks


def _build_neighbour_lists(
    lines: DataFrame,
    vocabulary: DataFrame,
    window: int,
    n_cohorts: int,
    n_blocks: int,
    repartition: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the `block`, neighbours (`others`), `weights` and `needed_by` blocks per word slice.

    A pair at distance d has weight `window` - d + 1: the number of window sizes that include it.
    """
    ids = F.explode_outer(F.array(F.transform("words", lambda word: F.xxhash64(word))))
    distance = F.explode(F.sequence(F.lit(1), F.lit(window)))
    with_distance = lines.select(ids.alias("ids")).withColumn("gap", distance)
    shifted_ids = F.slice("ids", F.col("gap") + 1, F.size("ids")).alias("later")
    pairs = with_distance.select(
        "gap", F.inline(F.arrays_zip("ids", shifted_ids))
    ).dropna()
    pairs = pairs.groupBy(
        F.least("ids", "later").alias("a"), F.greatest("ids", "later").alias("b")
    )
    pairs = pairs.agg(F.sum(window + 1 - F.col("gap")).alias("weight"))
    for id_col, other_col in ("ab", "ba"):
        lookup_df = vocabulary.select(F.col("id").alias(id_col), "slices")
        block = _assign_block(id_col, n_cohorts, n_blocks)
        pairs = lookup_join(pairs, lookup_df, [id_col], [other_col], "inner")
        pairs = pairs.withColumn("slice", hash_bucket(F.col("slices"), other_col)).drop(
            "slices"
        )
        location = F.struct(F.col(id_col).alias("id"), "slice", block.alias("block"))
        pairs = pairs.withColumn(f"at_{id_col}", location)
    both_directions = F.stack(F.lit(2), "at_a", "at_b", "at_b", "at_a").alias(
        "own", "other"
    )
    pairs = pairs.select("weight", both_directions).select("own.*", "other", "weight")
    neighbours = F.sort_array(F.collect_list(F.struct("other.id", "weight")))
    return (
        repartition(pairs)
        .groupBy("block", "id", "slice")
        .agg(
            neighbours["id"].alias("others"),
            neighbours["weight"].alias("weights"),
            F.collect_set("other.block").alias("needed_by"),
        )
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _adagrad_update(
    embeddings: np.ndarray,
    positives: np.ndarray,
    weights: np.ndarray,
    negatives: np.ndarray,
    settings: SkipGram,
) -> np.ndarray:
    """Return `embeddings` after AdaGrad steps towards weighted positives and away from negatives.

    Logits are offset by the log of the number of negatives, as in noise-contrastive estimation, so
    the vectors do not have to learn a shared direction to encode that constant.
    """
    offset = np.float32(math.log(settings.negatives))
    negative_weight = settings.negatives / negatives.shape[1]
    grad_sq_sum = np.full((len(embeddings), 1), 1e-20, np.float32)
    for _ in range(STEPS_PER_PASS):
        positive_coefs = weights * _sigmoid(
            offset - (positives @ embeddings[:, :, None])[:, :, 0]
        )
        negative_coefs = negative_weight * _sigmoid(
            (negatives @ embeddings[:, :, None])[:, :, 0] - offset
        )
        gradient = (
            positive_coefs[:, None] @ positives - negative_coefs[:, None] @ negatives
        )[:, 0]
        grad_sq_sum += np.square(gradient).mean(axis=1, keepdims=True)
        embeddings = embeddings + settings.rate * gradient / np.sqrt(grad_sq_sum)
    return embeddings


def _train_words(
    settings: SkipGram,
    words: pa.Table,
    sent: pa.Table,
    ids: pd.Index,
    vectors: np.ndarray,
) -> pa.Table:
    """Train `words` for one pass. `vectors` holds a centre and context vector for each of `ids`."""
    vectors = vectors.reshape(len(ids), 2, -1).swapaxes(0, 1)
    word_idx = ids.get_indexer(np.asarray(words["id"]))
    positive_idx = ids.get_indexer(flatten_lists(words["others"]))
    negative_idx = ids.get_indexer(flatten_lists(words["noise"])).reshape(
        len(words), -1
    )
    weights = flatten_lists(words["weights"]).astype(np.float32)
    lengths = np.asarray(pc.list_value_length(words["others"]))
    offsets = lengths.cumsum() - lengths
    updated = vectors[:, word_idx]
    for length in np.unique(lengths):
        bucket = np.flatnonzero(lengths == length)
        n_pairs = len(bucket) * (int(length) + settings.noise_words)
        for batch in np.array_split(
            bucket, min(len(bucket), n_pairs // PAIRS_PER_BATCH + 1)
        ):
            pair_idx = offsets[batch, None] + np.arange(length)
            pair_weights = weights[pair_idx] / weights[pair_idx].sum(
                axis=1, keepdims=True
            )
            for side, other_side in ((0, 1), (1, 0)):
                positives = vectors[other_side][positive_idx[pair_idx]]
                negatives = vectors[other_side][negative_idx[batch]]
                updated[side, batch] = _adagrad_update(
                    updated[side, batch], positives, pair_weights, negatives, settings
                )
    return sent.take(word_idx).append_column("vec", to_lists(updated.swapaxes(0, 1)))


def _train_block(settings: SkipGram, words: pa.Table, sent: pa.Table) -> pa.Table:
    ids = pd.Index(np.asarray(sent["id"]))
    vectors = to_matrix(sent["vec"], np.float32)
    return _train_words(settings, words, sent.drop_columns("vec"), ids, vectors)


def _train_streamed(
    settings: SkipGram, words: DataFrame, sent: DataFrame, n_blocks: int
) -> DataFrame:
    """Train for one pass, buffering each block's vectors and streaming its words in batches."""
    cast_to_schema = make_schema_caster(VECTOR_COLUMNS)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        metadata_batches = []
        vector_buffer = bytearray()
        vector_lookup = None
        for batch in batches:
            if n_vectors := batch["others"].null_count:
                # Unlike a slice, this copy does not keep the whole batch in memory.
                metadata_batches.append(
                    batch.select(["id", "slices"]).take(np.arange(n_vectors))
                )
                vector_buffer += flatten_lists(batch["vec"][:n_vectors]).tobytes()
            if n_vectors < len(batch):
                if vector_lookup is None:
                    metadata = pa.Table.from_batches(metadata_batches).combine_chunks()
                    ids = pd.Index(np.asarray(metadata["id"]))
                    vector_lookup = (
                        metadata,
                        ids,
                        np.frombuffer(vector_buffer, np.float32),
                    )
                batch_words = pa.Table.from_batches([batch[n_vectors:]])
                yield from cast_to_schema(
                    _train_words(settings, batch_words, *vector_lookup)
                ).to_batches()

    limit_arrow_batch_size(words.sparkSession)
    combined_df = sent.unionByName(words, allowMissingColumns=True).repartitionById(
        n_blocks, "block"
    )
    sorted_df = combined_df.sortWithinPartitions(
        F.array_size("others").asc_nulls_first()
    )
    return sorted_df.mapInArrow(train_partition, VECTOR_COLUMNS)


def _cohort_count(words: int, settings: SkipGram) -> int:
    return words // settings.cohort_words + 1


def sample_negatives(vocabulary: DataFrame, settings: SkipGram) -> DataFrame:
    """Return each word's `id` and its negative sample ids (`noise`), concatenated in pass order.

    Each pass draws one sample from each of `noise_words` equally likely strata of the vocabulary.
    Cohorts are evenly spaced within a stratum, so every word is sampled at about its expected rate.
    """
    n_strata = settings.noise_words
    slot = F.col("slot")
    n_cohorts = _cohort_count(vocabulary.count(), settings)
    cohorts = vocabulary.sparkSession.range(n_cohorts).toDF("cohort")
    slots = cohorts.withColumn("slot", F.explode(positions(settings.passes * n_strata)))
    stratum_offset = (
        F.col("cohort") / n_cohorts + random_uniform(settings.seed, slot)
    ) % 1
    uniform = (slot % n_strata + stratum_offset) / n_strata
    samples = sample_by_weight(
        slots, uniform, vocabulary, F.ceil(16 * F.pow("n", 0.75)), "drawn"
    )
    ordered_samples = F.sort_array(F.collect_list(F.struct("slot", "drawn")))["drawn"]
    negatives = samples.groupBy("cohort").agg(ordered_samples.alias("noise"))
    members = vocabulary.select(
        "id", hash_bucket(n_cohorts, "id").cast("long").alias("cohort")
    )
    return members.join(negatives.hint("shuffle_hash"), "cohort").drop("cohort")


def _build_routing_table(neighbour_lists: DataFrame, noise_words: int) -> DataFrame:
    """Return the `routes` per `id`: each `block` needing its vectors and in which pass (`turn`)."""
    blocks = F.explode(F.array_append("needed_by", F.col("block")))
    static_routes = neighbour_lists.select(
        "id", F.lit(ALL_PASSES).alias("turn"), blocks.alias("block")
    )
    negatives = neighbour_lists.select(
        "block", F.posexplode("noise").alias("slot", "id")
    )
    all_routes = static_routes.union(
        negatives.select("id", (F.col("slot") / noise_words).cast("int"), "block")
    )
    routes = F.collect_list(F.struct("turn", "block")).alias("routes")
    return all_routes.distinct().groupBy("id").agg(routes)


def word_vectors(lines: DataFrame, settings: SkipGram) -> DataFrame:
    """Train on each line's `words` and return every `word` with its count `n` and vector `vec`.

    `vec` is the sum of the word's centre and context vectors. A word that never co-occurs with a
    vocabulary word keeps its small random initialisation.
    """

    @F.arrow_udf("array<float>")
    def init_vectors(ids: pa.Array) -> pa.Array:
        draws = uniform_draws(ids, [settings.seed], settings.width).T.astype(np.float32)
        return to_lists(np.tile((draws - 0.5) / settings.width, 2))

    spark = lines.sparkSession
    lines = materialize(lines.select("words"))
    counts = materialize(count_words(lines, settings.min_count))
    n_words = counts.count()
    max_neighbours = F.least(2 * settings.window * F.col("n"), F.lit(n_words))
    n_slices = F.ceil(max_neighbours / settings.slice_pairs).cast("int")
    vocabulary = counts.withColumns({"id": F.xxhash64("word"), "slices": n_slices})
    max_slices = vocabulary.agg(F.max("slices")).first()[0]
    n_in_memory_blocks = block_count(vocabulary, max_neighbours, settings)
    n_streamed_blocks = streamed_block_count(
        vocabulary, max_neighbours, settings, n_in_memory_blocks
    )
    n_blocks = n_streamed_blocks or n_in_memory_blocks
    n_cohorts = _cohort_count(n_words, settings)

    def repartition(df: DataFrame) -> DataFrame:
        if n_streamed_blocks:
            return df.repartition(n_in_memory_blocks, "block", "id", "slice")
        return df.repartitionById(n_blocks, "block")

    word_slices = vocabulary.select(
        "id", F.explode(positions(F.col("slices"))).alias("slice")
    )
    word_slices = word_slices.withColumn(
        "block", _assign_block("id", n_cohorts, n_blocks)
    )
    word_slices = settle(
        word_slices.hint("shuffle_hash").join(
            sample_negatives(vocabulary, settings), "id"
        )
    )
    word_slices = repartition(word_slices).hint("shuffle_hash")
    neighbour_lists = _build_neighbour_lists(
        lines, vocabulary, settings.window, n_cohorts, n_blocks, repartition
    )
    with fixed_plans(spark):
        neighbour_lists = settle(
            neighbour_lists.join(word_slices, ["block", "id", "slice"])
        )
    routes = settle(_build_routing_table(neighbour_lists, settings.noise_words))

    # Words without pairs are never updated, but can still be sampled as negatives.
    initial_vectors = vocabulary.select("id", "slices", init_vectors("id").alias("vec"))
    unpaired_vectors = materialize(
        initial_vectors.join(neighbour_lists, "id", "left_anti")
    )
    vectors = initial_vectors
    for pass_idx in range(settings.passes):
        negatives = F.slice(
            "noise", pass_idx * settings.noise_words + 1, settings.noise_words
        )
        words = neighbour_lists.drop("needed_by").withColumn("noise", negatives)
        target_blocks = F.filter(
            "routes", lambda route: route.turn.isin(ALL_PASSES, pass_idx)
        )["block"]
        routed_vectors = vectors.join(routes, "id").withColumn(
            "block", F.explode(F.array_distinct(target_blocks))
        )
        routed_vectors = routed_vectors.drop("routes")
        train = partial(_train_block, settings)
        if n_streamed_blocks:
            trained = _train_streamed(
                settings, words.coalesce(n_blocks), routed_vectors, n_blocks
            )
        else:
            trained = map_blocks(
                words, routed_vectors, train, VECTOR_COLUMNS, n_blocks, in_place=True
            )
        trained = settle(trained)
        if (max_slices or 0) > 1:
            means = mean_vector(trained.where("slices > 1"), "vec", ["id", "slices"])
            merged = means.select("id", "slices", F.col("mean").cast("array<float>"))
            trained = materialize(trained.where("slices = 1").union(merged))
        vectors = trained.union(unpaired_vectors)

    joined_df = vocabulary.join(vectors, "id")
    vec = F.col("vec").cast("array<double>")
    halves = (F.slice(vec, start, settings.width) for start in (1, settings.width + 1))
    return joined_df.select(
        "word", "n", F.zip_with(*halves, lambda a, b: a + b).alias("vec")
    )
