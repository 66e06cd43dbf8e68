"""Nearest-centroid language identification with several TF-IDF centroids per language.

Each text is represented as a unit vector of hashed, lower-cased character 1- to 3-grams within word
boundaries, using sublinear term frequency and IDF weighting. Spherical k-means fits a few centroids
per language, so that different registers and scripts can have their own.

Short texts have low similarity to every centroid simply because they contain few n-grams. The
expected cosine similarity for a text of n letters is about sqrt(n / (n + h)), where h is learned
per language. A text is rejected when its score is well below that value.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.functions.matrices import flatten_lists, to_lists
from modelyard.functions.numeric import random_uniform
from modelyard.limits import BROADCAST_BYTES
from modelyard.llm.frames import SLICE_BYTES, column, map_batches, settle, with_outputs
from modelyard.llm.kernels import (
    as_strings,
    sizes_to_offsets,
    list_parent_indices,
    runs,
    text_slices,
)
from modelyard.operators.joins import lookup_join
from modelyard.operators.ranking import top_k
from modelyard.operators.tasks import map_groups

UNDETERMINED = "und"
CLUSTERING_STEPS = 8

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SLICE_BYTES = SLICE_BYTES // 4


@dataclass(frozen=True)
class Vectors:
    """Flattened sparse vectors, with each text's entry count (`sizes`) and letter count."""

    sizes: np.ndarray
    features: np.ndarray
    values: np.ndarray
    letters: np.ndarray

    @classmethod
    def of_ngrams(cls, texts: pa.Array, feature_bits: int) -> "Vectors":
        padded = [f" {text.lower()} " for text in as_strings(texts)]
        lengths = [len(text) for text in padded]
        code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
        is_letter = np.strings.isalpha(code_points.view("<U1"))
        code_points = np.where(is_letter, code_points, np.uint32(ord(" ")))
        row_prefixes = np.repeat(
            np.arange(len(texts), dtype=np.uint32) << feature_bits, lengths
        )
        hashes = np.zeros(len(code_points) + 1, np.uint32)
        keys = []
        for offset, in_word in enumerate(
            (is_letter, is_letter[:-1] | is_letter[1:], is_letter[1:-1])
        ):
            hashes = (
                (hashes ^ hashes >> 15)[:-1] + code_points[offset:]
            ) * _HASH_MULTIPLIER
            keys.append(
                (row_prefixes[offset:] | hashes >> (32 - feature_bits))[in_word]
            )
        keys = np.sort(np.concatenate(keys))
        run_starts, counts = runs(keys)
        keys = keys[run_starts].astype(np.int64)
        letter_counts = np.add.reduceat(
            is_letter, sizes_to_offsets(lengths)[:-1], dtype=np.int64
        )
        sizes = np.bincount(keys >> feature_bits, minlength=len(texts))
        return cls(sizes, keys & (1 << feature_bits) - 1, counts, letter_counts)

    def weighted(self, idf: np.ndarray) -> "Vectors":
        """Convert raw counts to L2-normalized TF-IDF vectors."""
        values = (1 + np.log(self.values)) * idf[self.features]
        norms = np.sqrt(
            np.bincount(list_parent_indices(self.sizes), values**2, len(self.sizes))
        )
        values = (values / norms.repeat(self.sizes)).astype(np.float32)
        return Vectors(self.sizes, self.features, values, self.letters)

    def cosines(self, centroids: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with each column of `centroids`."""
        split_points = sizes_to_offsets(self.sizes)[1:-1]
        rows = zip(
            np.split(self.values, split_points), np.split(self.features, split_points)
        )
        return np.array(
            [values @ centroids.take(features, axis=0) for values, features in rows]
        )


def _fit_language_centroids(examples: pa.Table, clusters: int, width: int) -> pa.Table:
    """Fit one language's centroids with spherical k-means and estimate its `half_letters`."""
    examples = examples.sort_by("place")
    sizes = np.asarray(examples["features"].combine_chunks().value_lengths())
    features = flatten_lists(examples["features"])
    values = flatten_lists(examples["values"])
    vectors = Vectors(sizes, features, values, np.asarray(examples["letters"]))
    assignments = np.arange(len(examples)) % clusters
    for _ in range(CLUSTERING_STEPS):
        flat_indices = features * clusters + assignments.repeat(sizes)
        sums = np.bincount(flat_indices, values, width * clusters).reshape(
            width, clusters
        )
        sums = sums[:, np.unique(assignments)]
        centroids = np.ascontiguousarray(
            sums / np.linalg.norm(sums, axis=0), np.float32
        )
        cosines = vectors.cosines(centroids)
        assignments = cosines.argmax(axis=1)
    # Each example biases its own centroid, so use leave-one-out (LOO) cosine similarities.
    total = sums.sum(axis=1, keepdims=True)
    dot_products = vectors.cosines(total)[:, 0]
    loo_cosines = (dot_products - 1) / np.sqrt(
        np.maximum((total**2).sum() - 2 * dot_products + 1, 1e-6)
    )
    half_letters = np.median(
        vectors.letters * (np.clip(loo_cosines, 0.01, 1) ** -2 - 1)
    )
    n_centroids = centroids.shape[1]
    return pa.table(
        {
            "lang": examples["lang"][:n_centroids],
            "cluster": np.arange(n_centroids),
            "centroid": to_lists(centroids.T),
            "half_letters": np.full(n_centroids, half_letters),
        }
    )


def _inverse_document_frequencies(
    docs: DataFrame, n_docs: int, feature_bits: int
) -> np.ndarray:
    def count_doc_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        counts = np.zeros(1 << feature_bits, np.int64)
        for batch in batches:
            for chunk in text_slices(batch["text"], _SLICE_BYTES):
                np.add.at(
                    counts,
                    Vectors.of_ngrams(batch["text"][chunk], feature_bits).features,
                    1,
                )
        yield np.flatnonzero(counts), counts[counts > 0]

    counts = map_batches(
        docs.select("text"), count_doc_frequencies, "feature int, n long"
    )
    counts = counts.groupBy("feature").agg(F.sum("n").alias("n")).toArrow()
    frequencies = np.zeros(1 << feature_bits)
    frequencies[np.asarray(counts["feature"])] = counts["n"]
    return 1 + np.log((1 + n_docs) / (1 + frequencies))


@dataclass(frozen=True)
class LanguageIdentifier:
    """Fitted model. Column c of `centroids` has label `languages[c]` and h = `half_letters[c]`."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: tuple[str, ...]
    half_letters: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        text_column: str = "text",
        label_column: str = "lang",
        clusters: int = 4,
        examples_per_language: int = 2000,
        feature_bits: int = 15,
    ) -> "LanguageIdentifier":
        """Train on labelled rows whose text contains at least one letter, ignoring all others.

        Document frequencies use all such rows. Each language's `clusters` centroids are fitted on
        at most `examples_per_language` distinct, untruncated texts, sampled by hash.
        """
        if not 1 <= feature_bits <= 22:
            raise ValueError("feature_bits must be between 1 and 22")
        labelled = docs.select(
            column(label_column).cast("string").alias("lang"),
            column(text_column).cast("string").alias("text"),
        )
        labelled = labelled.dropna().filter(F.col("text").rlike(r"\p{L}"))
        # Duplicates hash to the same value, so base each language's sampling rate on distinct texts.
        n_distinct = F.approx_count_distinct("text").alias("texts")
        lang_counts = settle(
            labelled.groupBy("lang").agg(F.count("*").alias("documents"), n_distinct)
        )
        n_languages, n_docs = lang_counts.agg(F.count("*"), F.sum("documents")).first()
        n_features = 1 << feature_bits
        if 4 * n_features * clusters * n_languages > BROADCAST_BYTES.get(
            docs.sparkSession
        ):
            raise ValueError(
                f"centroids for {n_languages} languages are too large to broadcast: lower "
                f"feature_bits or clusters, or raise {BROADCAST_BYTES.setting}"
            )
        idf = _inverse_document_frequencies(labelled, n_docs or 0, feature_bits)

        def vectorize(texts: pa.Array) -> tuple:
            vectors = Vectors.of_ngrams(texts, feature_bits).weighted(idf)
            to_list_array = partial(
                pa.LargeListArray.from_arrays, sizes_to_offsets(vectors.sizes)
            )
            return (
                to_list_array(vectors.features),
                to_list_array(vectors.values),
                vectors.letters,
            )

        sampled = lookup_join(labelled, lang_counts, ["lang"], ["text"], "inner")
        sampled = sampled.withColumn("draw", random_uniform(0, "text"))
        sampled = sampled.filter(
            F.col("draw") * F.col("texts") < 1.5 * examples_per_language
        ).distinct()
        schema = "features array<int>, values array<float>, letters long"
        vectors = with_outputs(
            sampled, vectorize, schema, [F.col("text")], _SLICE_BYTES
        )
        vectors = vectors.filter("letters > 0").drop("text")
        fitted = map_groups(
            top_k(vectors, ["lang"], ["draw"], examples_per_language),
            ["lang"],
            lambda examples: _fit_language_centroids(examples, clusters, n_features),
            "lang string, cluster int, centroid array<float>, half_letters double",
        )
        model = fitted.toArrow().sort_by(
            [("lang", "ascending"), ("cluster", "ascending")]
        )
        centroids = np.ascontiguousarray(
            flatten_lists(model["centroid"]).reshape(-1, n_features).T
        )
        languages = tuple(model["lang"].to_pylist())
        return cls(idf, centroids, languages, np.asarray(model["half_letters"]))

    def identify(
        self, docs: DataFrame, text_column: str = "text", min_score_ratio: float = 0.5
    ) -> DataFrame:
        """Add `lang_pred`, `score` and `rejected`, replacing input columns of those names.

        `lang_pred` is the language of the nearest centroid, with ties broken alphabetically, and
        `score` is the full text's cosine similarity to it. A text is `rejected` if its score is
        below `min_score_ratio` times the expected score for its length. Null texts and texts with
        no letters are rejected as `und` with score 0, as are all texts if the model has no
        languages. Duplicate rows are preserved, and empty input produces empty output.
        """
        schema = "lang_pred string, score double, rejected boolean"
        kernel = partial(self._classify, min_score_ratio)
        text = column(text_column).cast("string")
        return with_outputs(docs, kernel, schema, [text], _SLICE_BYTES)

    def _classify(self, min_score_ratio: float, texts: pa.Array) -> tuple:
        if not self.languages:
            return (
                [UNDETERMINED] * len(texts),
                np.zeros(len(texts)),
                np.ones(len(texts), bool),
            )
        vectors = Vectors.of_ngrams(texts, len(self.idf).bit_length() - 1).weighted(
            self.idf
        )
        cosines = vectors.cosines(self.centroids)
        nearest = cosines.argmax(axis=1)
        score = cosines.max(axis=1)
        n_letters = vectors.letters
        expected_score = np.sqrt(
            n_letters / np.maximum(n_letters + self.half_letters[nearest], 1)
        )
        labels = pa.array([*self.languages, UNDETERMINED])
        return (
            labels.take(np.where(n_letters > 0, nearest, len(self.languages))),
            np.minimum(score, 1).astype(np.float64),
            (n_letters == 0) | (score < min_score_ratio * expected_score),
        )
