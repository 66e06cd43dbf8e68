"""Build edges connecting similar records in groups of any size, without materializing all pairs."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.functions.arrays import positions
from modelyard.functions.numeric import hash_bucket
from modelyard.llm.components import find_component_roots
from modelyard.llm.frames import map_batches, settle
from modelyard.llm.kernels import sizes_to_offsets, list_parent_indices
from modelyard.operators.joins import lookup_join
from modelyard.operators.tasks import repartition_by_keys

_LINKED_SCHEMA = (
    "group long, tiles int, tile int, node long, payload binary, "
    "root long, degree long, reaches_first boolean"
)


@dataclass(frozen=True)
class SimilarityLinker:
    """Compares a group's members in tiles of about `tile_rows` members or `tile_bytes` bytes.

    `alike` takes a list of member payloads and returns their symmetric adjacency matrix.
    `regroup`, if given, takes rows of `group, node, payload` and assigns each `node` a `component`,
    splitting the groups into smaller ones that preserve every edge.
    """

    alike: Callable[[list[bytes]], np.ndarray]
    tile_rows: int
    tile_bytes: int = 2 << 20
    regroup: Callable[[DataFrame], DataFrame] | None = None

    def links(self, members: DataFrame, payloads: DataFrame) -> DataFrame:
        """Return `node, root` edges with the same components as the within-group similarity graph.

        `members` has columns `group, node, bytes` and `payloads` has `node, payload`. The first
        pass builds a spanning forest per tile. For multi-tile groups, a second pass compares each
        tile with the group's highest-degree node (its hub); members connected to the hub need not
        be compared with each other. Only the unmatched members are compared with the whole group.
        If they exceed one tile, the group is first split by `regroup`.
        """
        sizes = members.groupBy("group").agg(
            F.count("*").alias("n"), self._tiles().alias("tiles")
        )
        candidates = lookup_join(
            members,
            settle(sizes.filter("n > 1").drop("n")),
            ["group"],
            ["node"],
            "inner",
        )
        candidates = candidates.join(payloads, "node")
        first_pass = self._link(
            candidates.withColumn("tile", hash_bucket(F.col("tiles"), "node"))
        )
        edge_dfs = [first_pass]
        multi_tile_rows = first_pass.filter("tiles > 1")
        if not multi_tile_rows.isEmpty():
            second_pass = self._link(
                multi_tile_rows, guests=self._hubs(multi_tile_rows)
            )
            edge_dfs.append(second_pass)
            unmatched = second_pass.filter("not reaches_first")
            if not unmatched.isEmpty():
                edge_dfs.extend(self._link_strays(multi_tile_rows, unmatched))
        return reduce(
            DataFrame.union, (edges.select("node", "root") for edges in edge_dfs)
        )

    def _tiles(self) -> Column:
        tiles_needed = F.greatest(
            F.count("*") / self.tile_rows, F.sum("bytes") / self.tile_bytes
        )
        return F.least(F.ceil(tiles_needed), F.count("*")).cast("int")

    def _hubs(self, multi_tile_rows: DataFrame) -> DataFrame:
        hub = F.max_by(F.struct("tiles", "node", "payload"), F.struct("degree", "node"))
        return (
            multi_tile_rows.groupBy("group")
            .agg(hub.alias("hub"))
            .select("group", "hub.*")
        )

    def _link_strays(
        self, multi_tile_rows: DataFrame, unmatched: DataFrame
    ) -> Iterator[DataFrame]:
        with_sizes = unmatched.withColumn("bytes", F.octet_length("payload"))
        bucket_counts = settle(
            with_sizes.groupBy("group").agg(self._tiles().alias("piles"))
        )
        if (
            self.regroup
            and not (oversized_groups := bucket_counts.filter("piles > 1")).isEmpty()
        ):
            members = lookup_join(
                multi_tile_rows, oversized_groups, ["group"], ["node"], "inner"
            )
            payloads, bucket_counts = members.select(
                "node", "payload"
            ), bucket_counts.filter("piles = 1")
            sizes = payloads.select("node", F.octet_length("payload").alias("bytes"))
            regrouped = self.regroup(members).toDF("node", "group").join(sizes, "node")
            yield replace(self, regroup=None).links(settle(regrouped), payloads)
        candidates, probes = (
            lookup_join(df, bucket_counts, ["group"], ["node"], "inner")
            for df in (multi_tile_rows, unmatched)
        )
        candidates = candidates.withColumn("pile", F.explode(positions(F.col("piles"))))
        probes = probes.withColumn("pile", hash_bucket(F.col("piles"), "node"))
        yield self._link(candidates, probes, ["pile"])

    def _link(
        self,
        rows: DataFrame,
        guests: DataFrame | None = None,
        extra_keys: Sequence[str] = (),
    ) -> DataFrame:
        """Link similar rows within each tile, prepending `guests` to every tile of their group."""
        keys = ["group", "tiles", "tile", *extra_keys]
        rows = rows.select(*keys, F.lit(1).alias("seat"), "node", "payload")
        if guests is not None:
            replicated = guests.withColumn("tile", F.explode(positions(F.col("tiles"))))
            rows = rows.union(replicated.select(*keys, F.lit(0), "node", "payload"))
        sorted_members = F.sort_array(
            F.collect_list(F.struct("seat", "node", "payload"))
        )
        tiles = (
            repartition_by_keys(rows, keys)
            .groupBy(*keys)
            .agg(sorted_members.alias("members"))
        )
        edges = map_batches(tiles, self._link_tiles, _LINKED_SCHEMA)
        if extra_keys:
            return settle(edges.filter("node != root").select("node", "root"))
        return settle(edges.filter("tiles > 1 or node != root"))

    def _link_tiles(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            sizes = np.asarray(batch["members"].value_lengths())
            members = batch["members"].flatten()
            nodes = members.field("node")
            payloads = members.field("payload")
            offsets, tile_idx = sizes_to_offsets(sizes), list_parent_indices(sizes)
            roots = np.zeros(len(tile_idx), np.int64)
            degrees = np.zeros(len(tile_idx), np.int64)
            for start, stop in pairwise(offsets.tolist()):
                adjacency = self.alike(payloads[start:stop].to_pylist())
                degrees[start:stop] = adjacency.sum(axis=1)
                if degrees[start] < stop - start:
                    roots[start:stop] = find_component_roots(
                        stop - start, *np.nonzero(adjacency)
                    )
            group, n_tiles, tile_id = (
                batch[name].take(tile_idx) for name in ("group", "tiles", "tile")
            )
            next_pass_payloads = pc.if_else(pc.greater(n_tiles, 1), payloads, None)
            root_nodes = nodes.take(offsets[tile_idx] + roots)
            yield group, n_tiles, tile_id, nodes, next_pass_payloads, root_nodes, degrees, roots == 0
