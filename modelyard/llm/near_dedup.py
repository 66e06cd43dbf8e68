"""Near-duplicate detection using the weighted Jaccard similarity of word shingles.

BagMinHash signatures are computed map-side, and identical texts are then deduplicated. Signatures
are split into LSH bands, and texts that share a band and most of their signature form candidate
clusters. Within a cluster, every link is verified by exact multiset overlap. Large, sparsely linked
clusters, such as pages built from one template, are first split by prefix filtering on their rarest
shingles. Duplicate classes are the connected components of the links.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from modelyard.llm.bag_minhash import Bags
from modelyard.llm.components import connected_components
from modelyard.llm.frames import (
    SLICE_BYTES,
    pack_row,
    column,
    map_texts,
    settle,
    unpack_row,
    with_outputs,
)
from modelyard.llm.kernels import as_bytes
from modelyard.llm.linking import SimilarityLinker
from modelyard.operators.joins import lookup_join, plan_lookup_join

# Pairs with signature agreement up to this many standard errors below the threshold are verified.
SIGNATURE_TOLERANCE = 5

_MAX_ID = (1 << 63) - 1
_ROW_KEY = ["digest", "doc"]


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Finds documents whose bags of `shingle_words`-word shingles have similarity >= `threshold`.

    Pairs below the threshold are never linked. LSH uses `bands` bands of `band_rows` components;
    the defaults miss about four in a million pairs exactly at the threshold, and far fewer above.

    A text shorter than a shingle counts as one shingle, so it only matches texts of the same words.
    Null texts are treated as empty, and all texts without words form one class. Null ids sort last.
    The threshold is inclusive. `tile_rows` bounds the work per task without affecting the result.
    Texts are never truncated, and empty input produces empty output.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 5
    tile_rows: int = 512
    id_column: str = "doc_id"
    text_column: str = "text"

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return each input row's id, `class_id` (the smallest id in its class) and `kept` flag.

        `kept` is true for the class's canonical document, including any duplicate rows of it.
        """
        rows = self._rows(docs).select(
            F.col("row")[self.id_column].alias("id"), *_ROW_KEY
        )
        canonical = settle(self._leaders(docs).select("digest", "leader"))
        return lookup_join(rows, canonical, ["digest"], ["doc"]).select(
            F.col("id").alias(self.id_column),
            F.nullif("leader.doc", F.lit(_MAX_ID)).alias("class_id"),
            (F.col("leader") == F.struct("doc", "digest")).alias("kept"),
        )

    def drop(self, docs: DataFrame) -> DataFrame:
        """Keep exactly one row per class, the one with the smallest id, with all its columns."""
        canonical = self._leaders(docs).filter("leader.digest = digest")
        rows = self._rows(docs).join(canonical, _ROW_KEY, "left_semi")
        return unpack_row(rows.dropDuplicates(_ROW_KEY))

    def _rows(self, docs: DataFrame) -> DataFrame:
        text = F.coalesce(column(self.text_column).cast("string"), F.lit(""))
        doc_id = F.coalesce(column(self.id_column).cast("long"), F.lit(_MAX_ID))
        return pack_row(docs, digest=F.unhex(F.md5(text)), doc=doc_id)

    def _leaders(self, docs: DataFrame) -> DataFrame:
        """Return each distinct text's `digest`, smallest `doc` and canonical row key (`leader`)."""
        text = F.coalesce(
            F.col("row")[self.text_column].cast("string"), F.lit("")
        ).cast("binary")
        rows = self._rows(docs).select(*_ROW_KEY, text.alias("payload"))
        with_sizes = rows.withColumn("bytes", F.octet_length("payload"))
        with_signatures = with_outputs(
            with_sizes,
            self._sign,
            "signature binary",
            [F.col("payload")],
            SLICE_BYTES // 2,
        )
        texts = with_signatures.groupBy("digest", "bytes", "signature").agg(
            F.min("doc").alias("doc")
        )
        texts = settle(texts.withColumn("node", F.monotonically_increasing_id()))

        members = texts.join(self._candidate_clusters(texts), "node")
        payloads = rows.join(
            members.select("node", *_ROW_KEY), _ROW_KEY
        ).dropDuplicates(_ROW_KEY)
        links = SimilarityLinker(
            self._texts_alike, self.tile_rows, regroup=self._prefix_clusters
        ).links(
            members.select(F.col("component").alias("group"), "node", "bytes"),
            payloads.select("node", "payload"),
        )

        row_key = F.struct("doc", "digest")
        clustered = texts.select("node", *_ROW_KEY).join(
            connected_components(links), "node", "left"
        )
        clustered = settle(
            clustered.withColumn("component", F.coalesce("component", "node"))
        )
        canonical = clustered.groupBy("component").agg(
            F.min(row_key).alias("leader"), F.count("*").alias("n")
        )
        canonical = settle(canonical.filter("n > 1").drop("n"))
        with_canonical = lookup_join(clustered, canonical, ["component"], ["node"])
        return with_canonical.select(
            *_ROW_KEY, F.coalesce("leader", row_key).alias("leader")
        )

    def _candidate_clusters(self, texts: DataFrame) -> DataFrame:
        banded = texts.withColumn(
            "band", F.explode(F.sequence(F.lit(0), F.lit(self.bands - 1)))
        )
        band = F.substring(
            "signature", F.col("band") * self.band_rows + 1, self.band_rows
        )
        buckets = banded.select(
            F.xxhash64("band", band).alias("group"),
            "node",
            F.lit(self._size).alias("bytes"),
        )
        signatures = texts.select("node", F.col("signature").alias("payload"))
        linker = SimilarityLinker(self._signatures_alike, self.tile_rows)
        return connected_components(linker.links(buckets, signatures))

    def _prefix_clusters(self, members: DataFrame) -> DataFrame:
        """Split clusters by positional prefix filtering (Xiao et al. 2008), preserving all links.

        The overlap of two texts is at most their rarest shared shingle plus all more frequent ones.
        For each shingle, this bounds the size of a match whose rarest shared shingle is that one.
        """

        def extract_shingles(
            texts: pa.Array, groups: pa.Array, nodes: pa.Array
        ) -> tuple:
            bags = Bags.of_shingles(as_bytes(texts), self.shingle_words)
            shingle_keys = bags.element.view(np.int64) ^ np.asarray(groups)[bags.bag]
            return (
                shingle_keys,
                nodes.take(bags.bag),
                bags.weight,
                bags.totals()[bags.bag],
            )

        def join_on_shingle(df: DataFrame, lookup: DataFrame) -> DataFrame:
            return plan_lookup_join(df, ["shingle"], ["node"], math.inf, "inner")(
                lookup
            )

        schema = "shingle long, node long, weight long, size double"
        shingles = settle(
            map_texts(
                members.select("payload", "group", "node"), extract_shingles, schema
            )
        )
        shared = join_on_shingle(
            shingles, shingles.groupBy("shingle").count().filter("count > 1")
        )
        frequency_window = Window.partitionBy("node").orderBy(
            F.desc("count"), "shingle"
        )
        overlap = F.sum("weight").over(frequency_window)
        size = F.col("size")
        bounded = shared.withColumn(
            "partner", overlap * (1 + 1 / self.threshold) - size + 1e-6
        )
        prefixes = settle(bounded.filter(F.col("partner") >= self.threshold * size))
        smallest = F.min(F.struct("size", "node")).alias("host")
        anchors = prefixes.filter("partner >= size").groupBy("shingle").agg(smallest)
        candidates = join_on_shingle(prefixes, anchors).filter("partner >= host.size")
        return connected_components(
            candidates.select("node", F.col("host.node").alias("other"))
        )

    @property
    def _size(self) -> int:
        return self.bands * self.band_rows

    def _sign(self, texts: pa.Array) -> tuple[list[bytes]]:
        """Compute signatures with one byte per component; collisions only add a few candidates."""
        signatures = Bags.of_shingles(as_bytes(texts), self.shingle_words).signatures(
            self._size
        )
        return ([signature.tobytes() for signature in signatures.astype(np.uint8)],)

    def _signatures_alike(self, signatures: list[bytes]) -> np.ndarray:
        matrix = np.frombuffer(b"".join(signatures), np.uint8).reshape(-1, self._size)
        std_error = math.sqrt(self.threshold * (1 - self.threshold) / self._size)
        min_matches = self._size * (self.threshold - SIGNATURE_TOLERANCE * std_error)
        blocks = (
            matrix[start : start + 32, None] for start in range(0, len(matrix), 32)
        )
        match_counts = [
            (block == matrix).sum(axis=2, dtype=np.uint16) for block in blocks
        ]
        return np.vstack(match_counts) >= min_matches

    def _texts_alike(self, texts: list[bytes]) -> np.ndarray:
        return (
            Bags.of_shingles(texts, self.shingle_words).similarities() >= self.threshold
        )
