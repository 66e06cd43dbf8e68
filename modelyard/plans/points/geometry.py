"""Jobs that ingest point sets and measure their local geometry."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.arrays import is_finite_vector
from modelyard.functions.numeric import stable_stddev
from modelyard.operators.neighbours import PointSets
from modelyard.operators.statistics import center_vectors, mean_vector
from modelyard.session import materialize, repartition_small_scan
from modelyard.sources.files import write_sorted_csv
from modelyard.sources.store import Store
from modelyard.sources.tables import read_table

VECTOR_WIDTH = 100

# Number of anchor points averaged per spectrum, and number of neighbours per anchor.
ANCHORS, NEIGHBOURHOOD = 100, 199


def read_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read points with finite vectors of the expected length, without deduplicating vectors."""
    return read_table(spark, data_dir, "set_points").filter(
        is_finite_vector(F.col("vec"), VECTOR_WIDTH)
    )


def read_point_sets(spark: SparkSession, data_dir: str) -> PointSets:
    return PointSets.of(read_points(spark, data_dir), "set_id", "point_id", "vec")


def neighbour_distance_stats(point_sets: PointSets, ks: Sequence[int]) -> DataFrame:
    """Compute the mean and standard deviation of the points' mean k-NN distance, per set and k.

    Only values of k smaller than the set size are included.
    """
    neighbours = point_sets.neighbours(max(ks)).withColumn(
        "k", F.explode(F.lit(list(ks)))
    )
    by_point = neighbours.filter("place <= k").groupBy(
        F.col("group").alias("set_id"), "k", "id"
    )
    mean_distances = by_point.agg(
        F.avg("distance").alias("reach"), F.count("*").alias("found")
    )
    return (
        mean_distances.filter("found = k")
        .groupBy("set_id", "k")
        .agg(
            F.count("*").alias("n_points"),
            F.avg("reach").alias("distance_mean"),
            stable_stddev("reach").alias("distance_std"),
        )
    )


def _neighbour_rows(neighbours: DataFrame) -> DataFrame:
    renamed = neighbours.withColumnsRenamed({"id": "point_id", "group": "set_id"})
    return renamed.select("point_id", "place", "set_id", "neighbour_id", "distance")


def ingest_point_sets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate every vector and return data quality counts per set.

    Writes valid rows to `points` and invalid rows, with a rejection reason, to `quarantine`.
    """
    store = Store.for_job(spark, data_dir, output_dir, "ingest_point_sets")
    vec, reason = F.col("vec"), F.col("reason")
    error_code = F.when(F.size(vec) == VECTOR_WIDTH, "not_finite").otherwise(
        "bad_width"
    )
    df = read_table(spark, data_dir, "set_points")
    df = df.withColumn(
        "reason", F.when(~is_finite_vector(vec, VECTOR_WIDTH), error_code)
    )
    points, quarantined = store.write_tables(
        points=df.filter(reason.isNull()).drop("reason"),
        quarantine=df.filter(reason.isNotNull()),
    )
    validated = points.unionByName(quarantined.drop("vec"), allowMissingColumns=True)
    count_conditions = {
        "n_bad_width": reason == "bad_width",
        "n_not_finite": reason == "not_finite",
        "n_points": reason.isNull(),
    }
    return (
        validated.groupBy("set_id", "reason", "vec")
        .count()
        .groupBy("set_id")
        .agg(
            F.sum("count").alias("n_rows"),
            *(
                F.sum(F.when(condition, F.col("count")).otherwise(0)).alias(name)
                for name, condition in count_conditions.items()
            ),
            F.count("vec").alias("n_distinct"),
        )
    )


def center_point_sets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Subtract each set's mean vector from its points and write the mean vectors to `means`."""
    store = Store.for_job(spark, data_dir, output_dir, "center_point_sets")
    points = repartition_small_scan(read_points(spark, data_dir))
    means = store.write_table("means", mean_vector(points, "vec", ["set_id"]))
    return center_vectors(points, means, "vec", ["set_id"], "point_id").drop("vec")


def point_neighbours(spark: SparkSession, data_dir: str, *, k: int = 5) -> DataFrame:
    """Find each point's exact `k` nearest neighbours within its own set."""
    return _neighbour_rows(read_point_sets(spark, data_dir).neighbours(k))


def approximate_point_neighbours(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 5,
    recall: float = 0.96,
    leaf_rows: int = 256,
    seed: int = 1,
) -> DataFrame:
    """Find each point's `k` approximate nearest neighbours, targeting the given `recall`.

    Points are compared only within leaves of `leaf_rows` points. Returned distances are exact.
    """
    point_sets = read_point_sets(spark, data_dir)
    return _neighbour_rows(
        point_sets.approximate_neighbours(k, recall, leaf_rows, seed)
    )


def neighbour_distance_spread(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the mean and standard deviation of k-NN distances per set, for k = 1 and k = 5.

    Writes the standard deviations for k = 1 to the CSV file `spreads`.
    """
    store = Store.for_job(spark, data_dir, output_dir, "neighbour_distance_spread")
    stats = materialize(
        neighbour_distance_stats(read_point_sets(spark, data_dir), ks=(1, 5))
    )
    header = {"SetId": "set_id", "Std_of_distance": "distance_std"}
    write_sorted_csv(store, "spreads", stats.filter("k = 1"), header, ["set_id"])
    return stats


def local_spectra(
    spark: SparkSession,
    data_dir: str,
    *,
    anchors: int = ANCHORS,
    k: int = NEIGHBOURHOOD,
    seed: int = 1,
) -> DataFrame:
    """Average each set's normalized singular values over the neighbourhoods of random anchors.

    On a d-dimensional manifold, the spectrum drops off after d entries.
    """
    spectra = read_point_sets(spark, data_dir).local_spectra(anchors, k, seed)
    return spectra.withColumnRenamed("group", "set_id")
