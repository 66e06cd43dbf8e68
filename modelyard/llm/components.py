"""Connected components of an edge list, computed by randomised contraction."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.functions.numeric import random_key
from modelyard.limits import GROUP_ROWS
from modelyard.llm.frames import settle
from modelyard.operators.joins import lookup_join
from modelyard.sources.store import write_scratch_table


def find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Map nodes 0 to `n_nodes` - 1 to the smallest node in their component, within one task."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(ancestors := roots[roots], roots):
            roots = ancestors
        src, dst = roots[src], roots[dst]
        roots_differ = src != dst
        src, dst = src[roots_differ], dst[roots_differ]
    return roots


def _label_local_components(links: pa.Table) -> pa.Table:
    nodes, endpoints = np.unique(
        [np.asarray(links["a"]), np.asarray(links["b"])], return_inverse=True
    )
    roots = find_component_roots(len(nodes), *endpoints.reshape(2, -1))
    return pa.table({"node": nodes, "component": nodes[roots]})


def connected_components(links: DataFrame, seed: int = 0) -> DataFrame:
    """Return the `component` of each `node` in the two-column edge list, ignoring self-loops.

    Components are labelled by their smallest node id. Each round contracts every node into its
    neighbour with the lowest random priority, removing a constant fraction of nodes on any graph.
    Labelling runs in a single task only once at most `spark.modelyard.groupRows` edges remain.
    """
    edges = links.toDF("a", "b").filter("a != b")
    links = settle(
        edges.selectExpr("least(a, b) as a", "greatest(a, b) as b").distinct()
    )
    if links.count() <= GROUP_ROWS.get(links.sparkSession):
        single_group = links.withColumn("group", F.lit(0)).coalesce(1).groupBy("group")
        return settle(
            single_group.applyInArrow(
                _label_local_components, "node long, component long"
            )
        )

    symmetric_edges = links.union(links.select("b", "a")).toDF("node", "other")
    candidates = (
        F.struct(random_key(seed, c), F.col(c).alias("id"))
        for c in symmetric_edges.columns
    )
    parents = settle(
        symmetric_edges.groupBy("node").agg(
            F.min(F.least(*candidates))["id"].alias("host")
        )
    )
    half_contracted = lookup_join(
        links.toDF("node", "other"), parents, ["node"], ["other"]
    ).select("other", "host")
    half_contracted = settle(half_contracted.distinct()).toDF("node", "other")
    contracted = lookup_join(half_contracted, parents, ["node"], ["other"]).select(
        "other", "host"
    )
    parent_components = connected_components(
        write_scratch_table(contracted), seed + 1
    ).toDF("host", "whole")
    members = lookup_join(parents, parent_components, ["host"], ["node"])
    members = settle(members.select("node", F.coalesce("whole", "host").alias("whole")))
    labels = settle(members.groupBy("whole").agg(F.min("node").alias("component")))
    return write_scratch_table(
        lookup_join(members, labels, ["whole"], ["node"]).select("node", "component")
    )
