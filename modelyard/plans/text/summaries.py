"""Parse and validate summary lines, and compute tag statistics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.text import is_summary, summary_tags, summary_text, tokenize
from modelyard.operators.vocabulary import index_labels_by_appearance, multi_hot_encode
from modelyard.session import materialize, repartition_small_scan
from modelyard.sources.store import Store
from modelyard.sources.tables import read_table

# Data quality expectations for the training file.
EXPECTED_TAGS = 38
MAX_TAGS_PER_LINE = 8


def is_train() -> Column:
    return F.col("split") == "train"


def is_tagged() -> Column:
    return is_train() & (F.size("tags") > 0)


def parse_summaries(lines: DataFrame) -> DataFrame:
    """Parse train and test lines, adding `accepted` and, for accepted lines, `tags` and `text`."""
    line = F.col("line")
    is_accepted = is_summary(line, is_train())
    return lines.filter(F.col("split").isin("train", "test")).withColumns(
        {
            "accepted": is_accepted,
            "tags": F.when(is_accepted & is_train(), summary_tags(line)),
            "text": F.when(is_accepted, summary_text(line, is_train())),
        }
    )


def to_documents(lines: DataFrame) -> DataFrame:
    """Return accepted summaries as `line_id`, `split`, `tags` (null for test) and `tokens`."""
    accepted = parse_summaries(lines).filter("accepted")
    return accepted.select(
        "line_id", "split", "tags", tokenize(F.col("text")).alias("tokens")
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_documents(
        repartition_small_scan(read_table(spark, data_dir, "text_lines"))
    )


def read_tag_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `line_id` and `tags` for the accepted train lines."""
    documents = to_documents(read_table(spark, data_dir, "text_lines"))
    return documents.filter(is_train()).select("line_id", "tags")


def check_tagged_lines(lines: DataFrame, store: Store) -> DataFrame:
    """Validate train lines, writing failed rows to `offending_lines` and results to `checks`."""
    parsed = parse_summaries(lines.filter(is_train()))
    n_tags = F.size("tags")
    fail_conditions = {
        "malformed": ~F.col("accepted"),
        "no_tags": n_tags == 0,
        "too_many_tags": n_tags > MAX_TAGS_PER_LINE,
    }
    failed_check = F.coalesce(
        *(F.when(cond, name) for name, cond in fail_conditions.items())
    )
    checked_lines = parsed.select("line_id", "line", failed_check.alias("check_name"))
    failures = store.write_table(
        "offending_lines", checked_lines.dropna(subset="check_name")
    )
    tags = parsed.select(F.explode("tags")).distinct()

    def build_result(
        name: str, observed: Column, expected: int, first_line_id: Column
    ) -> Column:
        fields = {
            "check_name": F.lit(name),
            "observed": observed,
            "passed": observed == expected,
        }
        columns = (value.alias(field) for field, value in fields.items())
        return F.struct(*columns, first_line_id.cast("long").alias("first_line_id"))

    ids = {
        name: F.when(F.col("check_name") == name, F.col("line_id"))
        for name in fail_conditions
    }
    line_checks = [
        build_result(name, F.count(ids[name]), 0, F.min(ids[name]))
        for name in fail_conditions
    ]
    size_check = build_result(
        "vocabulary_size", F.count("*"), EXPECTED_TAGS, F.lit(None)
    )
    results = failures.agg(F.array(*line_checks).alias("all")).union(
        tags.agg(F.array(size_check))
    )
    return store.write_table("checks", results.select(F.inline("all")))


def ingest_tagged_text(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse summary lines into tags and text. The unquoted text may contain commas and quotes.

    Writes accepted lines to `documents`, partitioned by split, and rejected lines to `quarantine`.
    """
    store = Store.for_job(spark, data_dir, output_dir, "ingest_tagged_text")
    parsed = parse_summaries(read_table(spark, data_dir, "text_lines"))
    documents, rejected = store.write_tables(
        partition_by=["split"],
        documents=parsed.filter("accepted").drop("line"),
        quarantine=parsed.filter(~F.col("accepted")).drop("tags", "text"),
    )
    return documents.unionByName(rejected.drop("line"), allowMissingColumns=True)


def validate_tagged_text(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check that train lines are well formed, with 1 to 8 tags each and 38 distinct tags in all."""
    store = Store.for_job(spark, data_dir, output_dir, "validate_tagged_text")
    return check_tagged_lines(read_table(spark, data_dir, "text_lines"), store)


def tag_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count summaries by number of tags, from 1 to at least 8, including empty bins."""
    sizes = read_tag_lists(spark, data_dir).select(F.size("tags").alias("n_tags"))
    counts = sizes.groupBy("n_tags").count()
    max_bin = F.greatest(F.max("n_tags"), F.lit(MAX_TAGS_PER_LINE))
    bins = counts.agg(max_bin.alias("largest"))
    bins = bins.select(F.explode(F.sequence(F.lit(1), "largest")).alias("n_tags"))
    return bins.join(counts, "n_tags", "left").select(
        "n_tags", F.zeroifnull("count").alias("n_documents")
    )


def tag_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index tags by first appearance, with their occurrence and document counts."""
    tags = index_labels_by_appearance(
        read_tag_lists(spark, data_dir), "tags", "line_id"
    )
    tag_index = F.col("index").cast("int").alias("tag_index")
    return tags.select(
        F.col("label").alias("tag"), tag_index, "n_occurrences", "n_documents"
    )


def tag_multi_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multi-hot encode each tagged summary's tags as `target`, indexed by first appearance."""
    tagged = materialize(read_tag_lists(spark, data_dir).filter(F.size("tags") > 0))
    vocabulary = index_labels_by_appearance(tagged, "tags", "line_id")
    n_tags = F.size(F.array_distinct("tags")).alias("n_tags")
    encoded = multi_hot_encode(tagged, "tags", vocabulary, "line_id", "target")
    return encoded.select("line_id", n_tags, "target")


def approximate_tag_vocabulary(
    spark: SparkSession, data_dir: str, *, sketch_bits: int = 14
) -> DataFrame:
    """Count documents and tokens per tag, and estimate distinct words with HyperLogLog.

    The default sketch has a standard error below 1%.
    """
    documents = read_documents(spark, data_dir).filter(is_train())
    tags = documents.select(F.explode(F.array_distinct("tags")).alias("tag"), "tokens")
    words = tags.select("tag", F.posexplode_outer("tokens").alias("position", "word"))
    return words.groupBy("tag").agg(
        F.count_if(F.zeroifnull("position") == 0).alias("n_documents"),
        F.count("word").alias("n_tokens"),
        F.hll_sketch_estimate(F.hll_sketch_agg("word", sketch_bits)).alias(
            "approx_words"
        ),
    )
