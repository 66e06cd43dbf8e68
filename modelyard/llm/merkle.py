"""Merkle tree manifest of a table, with row-level inclusion proofs.

Each row is a leaf. A shard's leaves, sorted by key, form a tree whose root is the shard's subroot,
and the subroots, sorted by shard, form the top-level tree. A parent hash is the SHA-256 of its
children's concatenated hex hashes; the last parent in a level may have as few as one child.

All levels are stored as node rows that reference their parents. A recursive query builds the
proofs: it traverses from each leaf to the root, collecting sibling hashes and combining them with
the row's current hash. Only SQL functions are used, and no text is shuffled.

A proof shows that a row belongs to the table, but not that the table is complete. `changes` also
detects removed and duplicate rows, and `audit` validates the whole stored tree against its root.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.llm.frames import column, settle
from modelyard.operators.columns import create_small_table, union_all
from modelyard.operators.joins import lookup_join, plan_lookup_join
from modelyard.operators.ranking import add_sequential_ids
from modelyard.session import materialize
from modelyard.sources.store import Store

# node_id = first leaf number * `_HEIGHTS` + height. Heights above the subroots start from
# `_ABOVE_SHARDS`, which exceeds the height of any shard's tree.
_HEIGHTS, _ABOVE_SHARDS = 128, 64

# Each node is replicated once per band of this many descendant leaves to avoid join key skew.
BAND_LEAVES = 64

# Parent nodes hashed per task, so higher levels use progressively fewer tasks and files.
PARENTS_PER_TASK = 25_000

_HEADER_SCHEMA = "key string, fields array<string>, root string, tables array<string>"
_NODE_SCHEMA = (
    "first_leaf long, last_leaf long, node_id long, hash string, parent_id long, depth int, "
    "before string, after string"
)

# Each step joins a partial proof to its band's `links` in the next tier of levels, deepest first,
# and follows those starting at its current node. `LIMIT ALL` disables Spark's recursion row limit.
_PROOF_PATH_SQL = """
WITH RECURSIVE climb(claim, band, tier, reached) AS (
    SELECT claim, band, tier, named_struct(
        'node_id', node_id,
        'proof', CAST(array() AS array<struct<before binary, after binary>>),
        'folded', unhex(own))
    FROM {starts}
    UNION ALL
    SELECT /*+ SHUFFLE_HASH(above) */ claim, climb.band, climb.tier - 1,
        aggregate(links, reached, (at, link) -> if(link.node_id <> at.node_id, at, named_struct(
            'node_id', link.parent_id,
            'proof', array_append(at.proof, link.siblings),
            'folded', unhex(sha2(lower(hex(
                concat(link.siblings.before, at.folded, link.siblings.after))), 256)))))
    FROM climb JOIN {tiers} AS above ON above.band = climb.band AND above.tier = climb.tier
    WHERE climb.tier > 0)
SELECT claim.*, reached.* FROM climb WHERE tier = 0 LIMIT ALL
"""


def leaf_hash(fields: Sequence[str]) -> Column:
    """Return the SHA-256 of the fields, each encoded as `<byte length>:<text>`, or `-` if null."""
    texts = (column(field).cast("string") for field in fields)
    prefixed = (
        F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)
        for text in texts
    )
    return F.sha2(F.concat(*(F.coalesce(field, F.lit("-")) for field in prefixed)), 256)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root from a leaf hash and its proof alone, without the stored tree."""
    return F.aggregate(
        proof,
        leaf,
        lambda acc, step: F.sha2(F.concat(step.before, acc, step.after), 256),
    )


def _proof_to_hex(proof: Column) -> Column:
    sides = ("before", "after")
    return F.transform(
        proof, lambda step: F.struct(*(F.lower(F.hex(step[s])).alias(s) for s in sides))
    )


def _tree_height(arity: int) -> Column:
    """Return the number of tree levels above a level of `width` nodes."""
    capacities = F.lit([arity**n for n in range(63) if arity**n < 2**63])
    return F.size(F.filter(capacities, lambda capacity: capacity < F.col("width")))


def _build_node(
    first_leaf: Column, last_leaf: Column, height: int, digest: Column
) -> Column:
    return F.struct(
        first_leaf.alias("first_leaf"),
        last_leaf.alias("last_leaf"),
        (first_leaf * _HEIGHTS + height).alias("node_id"),
        digest.alias("hash"),
    )


def _build_levels(
    nodes: DataFrame, arity: int, height: int
) -> tuple[list[DataFrame], DataFrame]:
    """Build trees bottom-up; return the non-root nodes by level and each `tree`'s root `node`.

    `nodes` is the lowest level: each `node` with its `position` among the tree's `width` nodes.
    Depth is measured from the root of each tree.
    """
    max_width, n_nodes = nodes.agg(F.zeroifnull(F.max("width")), F.count("*")).first()
    siblings = F.col("run")
    child_index = F.col("place")
    levels = []
    roots = []
    depth = _tree_height(arity) + 1
    while max_width > 1:
        roots.append(nodes.filter("width = 1").select("tree", "node"))
        sibling_groups = nodes.filter("width > 1").groupBy(
            "tree",
            F.expr(f"(width + {arity - 1}) div {arity}").alias("width"),
            F.expr(f"position div {arity}").alias("position"),
        )
        sibling_groups = sibling_groups.agg(
            F.sort_array(F.collect_list("node")).alias("run")
        )
        digest = F.sha2(F.array_join(siblings.hash, ""), 256)
        height = height + 1
        parent = _build_node(
            siblings[0].first_leaf, F.element_at(siblings, -1).last_leaf, height, digest
        )
        max_width = -(-max_width // arity)
        n_nodes = n_nodes / arity
        n_partitions = math.ceil(n_nodes / PARENTS_PER_TASK)
        nodes = materialize(
            sibling_groups.withColumn("node", parent).coalesce(n_partitions)
        )
        children = nodes.select("*", F.posexplode(siblings).alias("place", "child"))
        levels.append(
            children.select(
                "child.*",
                F.col("node.node_id").alias("parent_id"),
                depth.alias("depth"),
                F.array_join(F.slice(siblings.hash, 1, child_index), "").alias(
                    "before"
                ),
                F.array_join(F.slice(siblings.hash, child_index + 2, arity), "").alias(
                    "after"
                ),
            )
        )
    return levels, union_all([*roots, nodes.select("tree", "node")])


@dataclass(frozen=True)
class Manifest:
    """A manifest's stored tables and its `root` hash, which is None for an empty table.

    `leaves` has each row's `key`, `shard`, `leaf` hash and global sequence `number`. `shards` has
    each `shard` with its `subroot` and leaf `depth`. `nodes` has every non-root node: its
    `node_id`, `hash`, `parent_id`, `depth` below the root, leaf range, and the sibling hashes
    `before` and `after` it. Keys and shards are wrapped in structs to make equality comparisons
    null-safe.
    """

    key: str
    fields: Sequence[str]
    root: str | None
    leaves: DataFrame
    shards: DataFrame
    nodes: DataFrame

    @classmethod
    def build(
        cls,
        rows: DataFrame,
        store: Store,
        key: str,
        shard_column: str,
        fields: Sequence[str],
        arity: int = 2,
    ) -> "Manifest":
        """Hash the `fields` of every row and write the full Merkle tree to `store`.

        Null keys and the null shard sort first. Rows with the same key are ordered by hash, and
        duplicate rows become separate leaves. Empty strings and nulls hash differently, values are
        never truncated before hashing, and other columns are ignored regardless of their names.
        """
        if arity < 2:
            raise ValueError("a parent needs room for at least two children")
        hashed = rows.select(
            F.struct(column(key).alias("value")).alias("key"),
            F.struct(column(shard_column).alias("value")).alias("shard"),
            leaf_hash(fields).alias("leaf"),
        )
        sort_keys = ["shard.value", "key.value", "leaf"]
        leaves = store.write_table(
            "leaves", add_sequential_ids(settle(hashed), sort_keys, "number", 0)
        )

        leaf_index = F.col("number")
        shard_aggs = F.min(leaf_index).alias("tree"), F.count("*").alias("width")
        shard_sizes = materialize(leaves.groupBy("shard").agg(*shard_aggs))
        leaf_nodes = lookup_join(
            leaves, shard_sizes, ["shard"], ["number"], "inner"
        ).withColumns(
            {
                "position": leaf_index - F.col("tree"),
                "node": _build_node(leaf_index, leaf_index, 0, F.col("leaf")),
            }
        )
        shard_levels, subroots = _build_levels(leaf_nodes, arity, 0)
        subroots = materialize(
            add_sequential_ids(subroots, ["tree"], "position", 0, total="width")
        )
        top_levels, root_df = _build_levels(
            subroots.withColumn("tree", F.lit(0)), arity, _ABOVE_SHARDS
        )
        shard_levels = [
            level.withColumn("depth", F.col("depth") + len(top_levels))
            for level in shard_levels
        ]

        shards = shard_sizes.join(
            subroots.selectExpr("tree", "node.hash as subroot"), "tree"
        )
        store.write_tables(
            nodes=union_all(
                [
                    create_small_table(store.spark, [], _NODE_SCHEMA),
                    *shard_levels,
                    *top_levels,
                ]
            ),
            shards=shards.select(
                "shard",
                "subroot",
                (_tree_height(arity) + len(top_levels)).alias("depth"),
            ),
        )
        # Write the header last, so the manifest is visible only once all of its tables exist.
        root = root_df.agg(F.max("node.hash")).first()[0]
        table_paths = map(store.current, ("leaves", "shards", "nodes"))
        header = (
            key,
            fields,
            root,
            [path.removeprefix(store.root) for path in table_paths],
        )
        store.write_table(
            "header", create_small_table(store.spark, [header], _HEADER_SCHEMA)
        )
        return cls.load(store)

    @classmethod
    def load(cls, store: Store) -> "Manifest":
        *header, table_paths = store.read_table("header").first()
        return cls(
            *header,
            *(store.spark.read.parquet(store.root + path) for path in table_paths),
        )

    def _tiers(self, tier: Column) -> DataFrame:
        """Collect parent `links` for each `band` of leaves and `tier` of levels, deepest first."""
        siblings = F.struct(
            *(F.unhex(side).alias(side) for side in ("before", "after"))
        )
        link = F.struct("depth", "node_id", "parent_id", siblings.alias("siblings"))
        bands = F.expr(
            f"sequence(first_leaf div {BAND_LEAVES}, last_leaf div {BAND_LEAVES})"
        )
        grouped = self.nodes.withColumn("band", F.explode(bands)).groupBy("band", tier)
        return settle(
            grouped.agg(F.sort_array(F.collect_list(link), asc=False).alias("links"))
        )

    def _claims(self, rows: DataFrame) -> DataFrame:
        """Return each distinct row's `key`, count (`copies`), hash (`own`) and matching leaf."""
        row_hashes = rows.groupBy(
            F.struct(column(self.key).alias("value")).alias("key"),
            leaf_hash(self.fields).alias("own"),
        )
        first_leaf = F.min(F.struct("number", "leaf", "shard"))
        leaves_by_hash = self.leaves.groupBy(F.col("leaf").alias("own")).agg(
            first_leaf.alias("equal")
        )
        leaves_by_key = self.leaves.groupBy("key").agg(first_leaf.alias("namesake"))
        row_hashes = settle(
            row_hashes.agg(F.count("*").alias("copies")).join(
                leaves_by_hash, "own", "left"
            )
        )
        # The lookup table has one row for every key, so never broadcast it.
        matches = plan_lookup_join(row_hashes, ["key"], ["own"], math.inf, "left")(
            leaves_by_key
        )
        matches = matches.withColumn("stored", F.coalesce("equal", "namesake"))
        return settle(matches.select("key", "own", "copies", "stored.*"))

    def prove(self, rows: DataFrame, levels_per_step: int = 8) -> DataFrame:
        """Return each row's key, stored `leaf`, `subroot` and `root`, and inclusion `proof`.

        A proof lists the sibling hashes `before` and `after` the path at each level. `folded_root`
        is recomputed from the input row and its proof; `verified` is true if it matches `root`.

        Each row is matched to the first stored leaf with the same hash, falling back to the first
        with the same key. A row with an unknown key has no leaf or proof and is not verified.
        Duplicate rows are preserved, and empty input produces empty output. Each recursion step
        shuffles the partial proofs, so it follows `levels_per_step` parent links at once; this
        setting does not affect the result.
        """
        tier = F.ceil(F.col("depth") / levels_per_step).alias("tier")
        matches = self._claims(rows)
        anchor_rows = lookup_join(
            matches, self.shards, ["shard"], ["own"], "inner"
        ).select(
            F.struct("key", "copies", "subroot", F.unhex("leaf").alias("leaf")).alias(
                "claim"
            ),
            F.expr(f"number div {BAND_LEAVES}").alias("band"),
            tier,
            (F.col("number") * _HEIGHTS).alias("node_id"),
            "own",
        )
        proofs = rows.sparkSession.sql(
            _PROOF_PATH_SQL, starts=anchor_rows, tiers=self._tiers(tier)
        )
        proofs = proofs.withColumn("folded", F.lower(F.hex("folded")))
        unmatched = matches.filter("number is null").select("key", "copies")
        results = proofs.unionByName(unmatched, allowMissingColumns=True)
        root = F.lit(self.root).cast("string")
        return results.withColumn(
            "copy", F.explode(F.sequence(F.lit(1), "copies"))
        ).select(
            F.col("key.value").alias(self.key),
            F.lower(F.hex("leaf")).alias("leaf"),
            "subroot",
            root.alias("root"),
            _proof_to_hex(F.col("proof")).alias("proof"),
            F.col("folded").alias("folded_root"),
            F.coalesce(F.col("folded") == root, F.lit(False)).alias("verified"),
        )

    def changes(self, rows: DataFrame) -> DataFrame:
        """Diff `rows` against the manifest and return each `added`, `removed` or `changed` key.

        `n_missing` counts the key's unmatched leaves and `n_new` its unmatched rows, so an extra
        duplicate counts as added. Null is treated as a regular key. An unchanged table returns no
        rows.
        """
        key = F.struct(column(self.key).alias("value"))
        count_delta = F.col("surplus")
        stored = self.leaves.select("key", "leaf", F.lit(-1).alias("surplus"))
        combined = stored.union(rows.select(key, leaf_hash(self.fields), F.lit(1)))
        deltas = combined.groupBy("key", "leaf").agg(
            F.sum(count_delta).alias("surplus")
        )
        n_missing, n_new = (
            F.sum(F.greatest(delta, F.lit(0))) for delta in (-count_delta, count_delta)
        )
        change_type = (
            F.when(n_missing == 0, "added")
            .when(n_new == 0, "removed")
            .otherwise("changed")
        )
        by_key = (
            deltas.filter(count_delta != 0)
            .groupBy("key.value")
            .agg(change_type, n_missing, n_new)
        )
        return by_key.toDF(self.key, "change", "n_missing", "n_new")

    def audit(self) -> DataFrame:
        """Return the `node_id`, `first_leaf` and `fault` of each integrity error in the stored tree.

        Every node must be stored exactly once and match the hash of all its children, or of its
        leaf. An empty result therefore proves that the leaf hashes are exactly those under `root`.
        All nodes are checked in parallel, without traversing the tree.
        """
        root_id = (
            self.nodes.filter("depth = 1")
            .agg(F.zeroifnull(F.max("parent_id")))
            .first()[0]
        )
        root_rows = [(root_id, self.root)] if self.root else []
        stored = create_small_table(
            self.nodes.sparkSession, root_rows, "node_id long, hash string"
        )
        stored = stored.union(self.nodes.select("node_id", "hash")).groupBy("node_id")
        stored = stored.agg(F.count("*").alias("copies"), F.min("hash").alias("hash"))

        child_hashes = F.concat("before", "hash", "after")
        child_index, n_children = (
            F.try_divide(F.length(text), F.length("hash"))
            for text in ("before", child_hashes)
        )
        children = self.nodes.select(
            "parent_id", F.sha2(child_hashes, 256), child_index, n_children
        )
        leaves = self.leaves.select(
            F.col("number") * _HEIGHTS, "leaf", F.lit(0), F.lit(1)
        )
        recomputed = children.union(leaves).toDF("node_id", "implied", "place", "size")
        by_position = recomputed.fillna({"implied": ""}).groupBy("node_id", "place")
        hash_bounds = F.min("implied").alias("least"), F.max("implied").alias("most")
        by_position = by_position.agg(
            F.count("*").alias("n"), F.max("size").alias("size"), *hash_bounds
        )
        expected = by_position.groupBy("node_id").agg(
            ((F.max("n") == 1) & (F.count("*") == F.max("size"))).alias("is_complete"),
            F.when(F.min("least") == F.max("most"), F.min("least")).alias("implied"),
        )
        fault = (
            F.when(F.isnull("copies"), "missing node")
            .when(F.col("copies") > 1, "repeated node")
            .when(F.expr("is_complete is not true"), "missing or repeated child")
            .when(F.expr("(implied = hash) is not true"), "wrong hash")
        )
        first_leaf = F.expr(f"node_id div {_HEIGHTS}").alias("first_leaf")
        joined = stored.join(expected, "node_id", "full")
        return joined.select("node_id", first_leaf, fault.alias("fault")).dropna(
            subset="fault"
        )
