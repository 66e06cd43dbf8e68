"""Skew-aware joins to lookup tables."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from modelyard.functions.arrays import positions
from modelyard.functions.numeric import hash_bucket
from modelyard.limits import BROADCAST_BYTES, GROUP_ROWS, HOT_KEY_BYTES
from modelyard.session import get_parallelism

# Per-row overhead in a join's hash table, in bytes.
ROW_OVERHEAD = 32

# Target size of the lookup table partition held by each `lookup_join_by_ids` task.
MAX_HASH_TABLE_BYTES = 16 << 20


def _value_bytes(value: Column, data_type: DataType) -> Column:
    """Return an upper bound on a value's size in Spark's row format (slot plus padded payload)."""
    if isinstance(data_type, StringType | BinaryType):
        payload_bytes = F.octet_length(value) + 7
    elif isinstance(data_type, StructType):
        payload_bytes = sum(
            (_value_bytes(value[f.name], f.dataType) for f in data_type), F.lit(8)
        )
    elif not isinstance(data_type, ArrayType):
        payload_bytes = F.lit(0)
    elif isinstance(data_type.elementType, NumericType):
        payload_bytes = F.array_size(value).cast("long") * 9 + 16
    else:
        element_bytes = F.transform(
            value, lambda x: _value_bytes(x, data_type.elementType)
        )
        payload_bytes = F.aggregate(
            element_bytes, F.lit(16).cast("long"), lambda acc, x: acc + x
        )
    return F.coalesce(payload_bytes, F.lit(0)).cast("long") + 8


def _row_bytes(df: DataFrame) -> Column:
    field_bytes = (
        _value_bytes(F.col(field.name), field.dataType) for field in df.schema
    )
    return sum(field_bytes, F.lit(ROW_OVERHEAD))


def table_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of `df` in bytes, including strings and arrays."""
    return df.agg(F.sum(_row_bytes(df))).first()[0] or 0


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return keys with too many rows for one task and their salt bucket count `slices`, or None.

    The result is sized before it is collected and never exceeds `HOT_KEY_BYTES`. If it would, a
    key is kept only if its fraction of all salt buckets is at least its fraction of that budget.
    The remaining keys are shuffled unsalted. With default settings, an omitted short key accounts
    for at most about a millionth of the rows.
    """
    spark = df.sparkSession
    n_salts = F.ceil(F.count("*") / GROUP_ROWS.get(spark)).cast("int")
    hot_keys_df = (
        df.groupBy(*keys).agg(n_salts.alias("slices")).filter("slices > 1").persist()
    )
    try:
        size_bytes, total_salts = hot_keys_df.agg(
            F.sum(_row_bytes(hot_keys_df)), F.sum("slices")
        ).first()
        if not size_bytes:
            return None
        budget_bytes = HOT_KEY_BYTES.get(spark)
        fits_budget = F.col("slices") / total_salts * budget_bytes >= _row_bytes(
            hot_keys_df
        )
        collected_keys = (
            hot_keys_df
            if size_bytes <= budget_bytes
            else hot_keys_df.filter(fits_budget)
        ).toArrow()
    finally:
        hot_keys_df.unpersist()
    return spark.createDataFrame(collected_keys) if len(collected_keys) else None


def plan_lookup_join(
    df: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str],
    size_bytes: int,
    how: str,
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that left- or inner-joins `df` to a lookup table of `size_bytes` bytes.

    A lookup table within the broadcast limit is broadcast. Otherwise both sides are shuffled:
    rows with hot keys are salted by hashing the `salt_by` columns, and the matching lookup rows
    are replicated for each salt value.
    """
    keys = list(keys)
    if size_bytes <= BROADCAST_BYTES.get(df.sparkSession):
        return lambda lookup_df: df.join(F.broadcast(lookup_df), keys, how)
    # Force a sort-merge join, as Spark underestimates array columns and might still broadcast.
    if (hot_keys_df := find_hot_keys(df, keys)) is None:
        return lambda lookup_df: df.join(lookup_df.hint("merge"), keys, how)
    hot_keys_df = F.broadcast(hot_keys_df.toDF(*keys, "_salt"))
    n_salts = F.coalesce("_salt", F.lit(1))
    salted_df = df.join(hot_keys_df, keys, "left").withColumn(
        "_salt", hash_bucket(n_salts, *salt_by)
    )

    def join_with_salt(lookup_df: DataFrame) -> DataFrame:
        replicated_df = lookup_df.join(hot_keys_df, keys, "left").withColumn(
            "_salt", F.explode(positions(n_salts))
        )
        return salted_df.join(replicated_df.hint("merge"), [*keys, "_salt"], how).drop(
            "_salt"
        )

    return join_with_salt


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[Column | str],
    how: str = "left",
) -> DataFrame:
    """Estimate the size of a stored or materialized `lookup_df` and join via `plan_lookup_join`."""
    return plan_lookup_join(df, keys, salt_by, table_bytes(lookup_df), how)(lookup_df)


def lookup_join_by_ids(
    df: DataFrame, lookup_dfs: Sequence[DataFrame], salt_by: Sequence[Column | str]
) -> DataFrame:
    """Left-join stored lookup tables on their first column, expecting about one row per id.

    Unlike `lookup_join`, this never sorts the rows: a table too large to broadcast is split into
    task-sized partitions for a shuffle hash join. List the narrowest table first, as its columns
    are carried through later shuffles.
    """
    spark, joined_df = df.sparkSession, df
    for lookup_df in lookup_dfs:
        keys, size_bytes = lookup_df.columns[:1], table_bytes(lookup_df)
        if size_bytes <= BROADCAST_BYTES.get(spark):
            joined_df = joined_df.join(F.broadcast(lookup_df), keys, "left")
            continue
        if (hot_keys_df := find_hot_keys(df, keys)) is not None:
            hot_keys_df, n_salts = F.broadcast(
                hot_keys_df.toDF(*keys, "_salt")
            ), F.coalesce("_salt", F.lit(1))
            joined_df, lookup_df = (
                side.join(hot_keys_df, keys, "left") for side in (joined_df, lookup_df)
            )
            joined_df = joined_df.withColumn("_salt", hash_bucket(n_salts, *salt_by))
            lookup_df, keys = lookup_df.withColumn(
                "_salt", F.explode(positions(n_salts))
            ), [*keys, "_salt"]
        n_partitions = max(
            2 * get_parallelism(spark), math.ceil(size_bytes / MAX_HASH_TABLE_BYTES)
        )
        joined_df, lookup_df = (
            side.repartition(n_partitions, *keys) for side in (joined_df, lookup_df)
        )
        joined_df = joined_df.join(lookup_df.hint("shuffle_hash"), keys, "left").drop(
            "_salt"
        )
    return joined_df


def fill_template(
    template_df: DataFrame,
    predictions_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    fallback: Column,
) -> DataFrame:
    """Left-join the predicted `value_col` to the template keys, filling nulls with `fallback`."""
    # Stored predictions compress so well that Spark would otherwise broadcast millions of rows.
    values_df = predictions_df.select(*keys, value_col).hint("merge")
    joined_df = template_df.select(*keys).join(values_df, list(keys), "left")
    return joined_df.withColumn(value_col, F.coalesce(value_col, fallback))
