"""Resample sources to target word counts by entropy balancing (Hainmueller, 2012).

Among all document sampling rates that meet every source's target, entropy balancing picks those
with minimum relative entropy to a uniform rate: `min(cap, base_rate * exp(tilt * size))`, with one
Lagrange multiplier (the tilt) per source. The tilts minimise a convex dual whose gradient and
diagonal Hessian are sums over documents. Documents with the same source and size form a cell and
share a rate, so Newton's method runs on per-cell counts without shuffling the texts.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.functions.numeric import random_key
from modelyard.llm.frames import pack_row, column, settle, unpack_row
from modelyard.llm.words import word_count
from modelyard.operators.joins import lookup_join, plan_lookup_join, table_bytes
from modelyard.operators.ranking import add_sequential_ids
from modelyard.operators.tasks import map_groups

# Newton's method stops when every source is within this relative tolerance of its target.
TOLERANCE = 1e-6
MAX_STEPS = 200

# Adds a `weight` column to a DataFrame of sources with `source` and `source_size` columns.
Weights = Callable[[DataFrame], DataFrame]

_CELL_KEY = ["key", "size"]


def named_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Weights:
    """Assign weights by source name. The key None matches rows with a null source."""
    if min([default, *weights.values()]) < 0:
        raise ValueError("weights must not be negative")
    cases = (
        F.when(F.col("source").eqNullSafe(name), float(w))
        for name, w in weights.items()
    )
    weight = F.coalesce(*cases, F.lit(float(default)))
    return lambda sources: sources.withColumn("weight", weight)


def cyclic_weights(cycle: Sequence[float]) -> Weights:
    """Assign weights round-robin to the sources in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        ranked = add_sequential_ids(
            sources, [F.asc_nulls_last("source")], "rank", start=0
        )
        weight = F.lit([float(w) for w in cycle])[
            (F.col("rank") % len(cycle)).cast("int")
        ]
        return ranked.withColumn("weight", weight).drop("rank")

    return add_weights


def _round_cells(cells: pa.Table) -> pa.Table:
    """Round one source's rates to `copies` per document plus `extra` copies per cell.

    Longest documents go first, and the rounding error carries over to shorter ones, which can
    correct it more finely. The longest document's word count bounds the number of cells.
    """
    cells = cells.sort_by([("size", "descending")])
    sizes, counts, rates = (
        np.asarray(cells[name]) for name in ("size", "documents", "rate")
    )
    copies = np.floor(rates + 1e-12)
    fractions = np.maximum(rates - copies, 0)
    carry = 0.0
    extra = []
    for size, num_docs, fraction in zip(
        sizes.tolist(), counts.tolist(), fractions.tolist()
    ):
        carry += size * num_docs * fraction
        extra.append(min(max(round(carry / size), 0), num_docs) if fraction else 0)
        carry -= size * extra[-1]
    return cells.append_column("copies", [copies]).append_column("extra", [extra])


def _with_row_ids(df: DataFrame) -> DataFrame:
    """Materialise a unique row id, `place`, so a sort can spread equal rows across tasks."""
    return settle(df.withColumn("place", F.monotonically_increasing_id()))


def _with_draw_cutoffs(cells: DataFrame, doc_draws: DataFrame) -> DataFrame:
    """Add each cell's cutoff draw for an extra copy (`last`) and excess tie count (`spare`)."""
    ranked = add_sequential_ids(doc_draws, ["draw", "place"], "extra", by=_CELL_KEY)
    ranked = ranked.select(*_CELL_KEY, "extra", F.col("draw").alias("last"))
    ties = ranked.groupBy(*_CELL_KEY, "last").agg(
        F.max("extra").alias("end"), F.count("*").alias("n")
    )
    cutoffs = cells.join(ranked, [*_CELL_KEY, "extra"], "left")
    cutoffs = cutoffs.join(ties.filter("n > 1"), [*_CELL_KEY, "last"], "left")
    return cutoffs.withColumn("spare", F.col("end") - F.col("extra")).drop("end", "n")


@dataclass(frozen=True)
class Mixture:
    """Resamples a corpus to `volume` times its word count, split across sources by `weights`.

    No document is sampled more than `max_copies` times, so a source's target is capped at that
    multiple of its size and the excess is redistributed to the other sources by weight.

    Null is treated as a separate source. Documents without words, including null texts, are never
    sampled. Selection among documents of equal source and size is deterministic given `seed` and
    the id. Rows are not deduplicated: those with duplicate or null ids are selected by content, and
    identical rows may differ by one copy. Documents are never split, so a source with a very long
    document can miss its target by up to that document's size. Empty input produces empty output.
    """

    weights: Weights
    volume: float = 1.0
    max_copies: int = 2
    seed: int = 0
    id_column: str = "doc_id"
    source_column: str = "source"
    text_column: str = "text"

    def plan(self, docs: DataFrame, size: Column | None = None) -> DataFrame:
        """Add or overwrite the `size`, `source_size`, `target`, `rate` and `copies` columns.

        `size` defaults to the text's word count; pass another measure, such as tokens, to override.
        """
        output_columns = ("size", "source_size", "target", "rate", "copies")
        return unpack_row(
            self._decide(docs, size), **{name: F.col(name) for name in output_columns}
        )

    def mix(self, docs: DataFrame, size: Column | None = None) -> DataFrame:
        """Repeat each row by its planned number of copies, keeping the input columns."""
        return self._decide(docs, size).select(
            F.inline(F.array_repeat("row", F.col("copies")))
        )

    def _decide(self, docs: DataFrame, size: Column | None) -> DataFrame:
        size = word_count(column(self.text_column)) if size is None else size
        source = column(self.source_column).cast("string")
        rows = pack_row(
            docs,
            key=F.struct(source.alias("source")),
            size=F.greatest(size.cast("long"), F.lit(0)),
            draw=random_key(self.seed, column(self.id_column)),
        )
        doc_draws = _with_row_ids(rows.drop("row"))
        cells = settle(
            doc_draws.groupBy(*_CELL_KEY).agg(F.count("*").alias("documents"))
        )
        sources = self._targets(cells)
        rounded = map_groups(
            self._rates(cells.filter("size > 0"), sources),
            ["key"],
            _round_cells,
            "key struct<source: string>, size long, rate double, copies int, extra long",
        )
        rounded = settle(rounded)

        targets = lookup_join(
            cells, sources.select("key", "source_size", "target"), ["key"], ["size"]
        )
        cell_plan = settle(
            targets.join(_with_draw_cutoffs(rounded, doc_draws), _CELL_KEY, "left")
        )
        row_plan = lookup_join(rows, cell_plan, _CELL_KEY, ["draw"])
        row_plan = row_plan.withColumn("lucky", F.col("draw") <= F.col("last"))
        if not cell_plan.filter("spare > 0").isEmpty():
            row_plan = self._break_ties(row_plan)
        copies = F.zeroifnull("copies") + F.zeroifnull(F.col("lucky").cast("int"))
        return row_plan.withColumns({"rate": F.zeroifnull("rate"), "copies": copies})

    def _break_ties(self, row_plan: DataFrame) -> DataFrame:
        """Remove the extra copy from `spare` of the rows tied at each cell's cutoff draw."""
        is_tied = (F.col("draw") == F.col("last")) & (F.zeroifnull("spare") > 0)
        content_hash = random_key(self.seed, F.col("row").cast("string"))
        tied = _with_row_ids(
            row_plan.filter(is_tied).withColumn("content", content_hash)
        )
        tied = add_sequential_ids(tied, ["content", "place"], "turn", by=_CELL_KEY)
        tied = tied.withColumn("lucky", F.col("turn") > F.col("spare"))
        return row_plan.filter(~is_tied).union(tied.select(*row_plan.columns))

    def _targets(self, cells: DataFrame) -> DataFrame:
        """Compute each source's `target` by weighted water-filling of the requested volume."""
        sources = cells.groupBy("key").agg(
            F.sum(F.col("size") * F.col("documents")).alias("source_size"),
            F.min(F.nullif("size", F.lit(0))).alias("shortest"),
        )
        sources = settle(
            self.weights(sources.withColumn("source", F.col("key.source")))
        )
        size = F.col("source_size").cast("double")
        weight = F.col("weight")
        cap, level = self.max_copies * size, 0.0
        while True:
            is_capped = cap <= level * weight
            remaining = F.sum(
                self.volume * size - F.when(is_capped, cap).otherwise(0.0)
            )
            next_level = sources.agg(
                F.try_divide(remaining, F.sum(F.when(~is_capped, weight)))
            ).first()[0]
            if next_level is None or next_level <= level * (1 + 1e-12):
                return sources.withColumn("target", F.least(cap, level * weight))
            level = next_level

    def _rates(self, cells: DataFrame, sources: DataFrame) -> DataFrame:
        """Solve for each cell's sampling `rate`, with one Newton step for all sources per pass.

        The cap makes the dual's gradient non-smooth, so a step that would leave the bracket between
        `low` and `high` around the optimum falls back to bisection.
        """
        base_rate = float(min(self.volume, self.max_copies)) or 1.0
        target = F.col("target")
        tilt = F.col("tilt")
        size = F.col("size")
        mean_rate = target / F.col("source_size")
        max_tilt = math.log(self.max_copies / base_rate) / F.col("shortest")
        initial_tilt = F.when(target == 0, -math.inf).when(
            mean_rate >= self.max_copies, max_tilt
        )
        state = sources.filter("source_size > 0").select(
            "key",
            "target",
            initial_tilt.otherwise(0.0).alias("tilt"),
            F.least(F.log(mean_rate / base_rate) / F.col("shortest"), F.lit(0.0)).alias(
                "low"
            ),
            max_tilt.alias("high"),
        )
        join_cells = plan_lookup_join(
            cells, ["key"], ["size"], table_bytes(state), "inner"
        )

        uncapped_rate = base_rate * F.exp(tilt * size)
        rate = F.least(uncapped_rate, F.lit(float(self.max_copies)))
        words = F.col("documents") * size * rate
        gradient = F.col("gradient")
        hessian = F.col("hessian")
        converged = F.abs(gradient) <= TOLERANCE * target
        low = F.when(gradient < 0, tilt).otherwise(F.col("low"))
        high = F.when(gradient > 0, tilt).otherwise(F.col("high"))
        newton = tilt - F.try_divide(gradient, hessian)
        next_tilt = F.when(converged, tilt).when(
            (low < newton) & (newton < high), newton
        )
        updates = {
            "tilt": next_tilt.otherwise((low + high) / 2),
            "low": low,
            "high": high,
        }
        for _ in range(MAX_STEPS):
            sums = join_cells(state).groupBy(*state.columns)
            sums = sums.agg(
                (F.sum(words) - target).alias("gradient"),
                F.sum(F.when(uncapped_rate <= self.max_copies, words * size)).alias(
                    "hessian"
                ),
            )
            sums = settle(sums.withColumns({"solved": converged, **updates}))
            state = sums.select(*state.columns)
            if not sums.filter("not solved").count():
                return join_cells(state).select(
                    *_CELL_KEY, "documents", rate.alias("rate")
                )
        raise ArithmeticError(
            f"the source targets were not met in {MAX_STEPS} Newton steps"
        )
