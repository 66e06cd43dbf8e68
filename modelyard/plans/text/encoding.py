"""Jobs that encode summaries as word indices, padded sequences and pretrained embeddings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.arrays import is_finite_vector, take_last
from modelyard.functions.text import DECIMAL_NUMBER, matches_fields, split_fields
from modelyard.operators import vocabulary
from modelyard.operators.columns import evaluate_once
from modelyard.plans.text.summaries import read_documents
from modelyard.session import materialize, repartition_small_scan
from modelyard.sources.store import Store
from modelyard.sources.tables import read_table

SEQUENCE_LENGTH = 306
VECTOR_WIDTH = 200


def read_vector_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the pretrained word vectors, parsing `coefs` into `vec` (null if malformed)."""
    coefs = F.col("coefs")
    values = split_fields(coefs, " ").cast("array<double>")
    parsed = F.array(
        F.when(matches_fields(coefs, DECIMAL_NUMBER, VECTOR_WIDTH), values)
    )
    finite = F.filter(
        parsed, lambda vec: is_finite_vector(vec.cast("array<float>"), VECTOR_WIDTH)
    )
    return evaluate_once(
        repartition_small_scan(read_table(spark, data_dir, "pretrained_words")),
        "vec",
        F.get(finite, 0),
    )


def get_latest_vectors(lines: DataFrame) -> DataFrame:
    """Return each word's latest valid `line_no` and `vec`; `n_versions` counts its valid lines."""
    return (
        lines.filter(F.isnotnull("vec"))
        .groupBy("word")
        .agg(
            F.max("line_no").alias("line_no"),
            F.count("*").alias("n_versions"),
            F.max_by("vec", "line_no").alias("vec"),
        )
    )


def save_word_vectors(lines: DataFrame, store: Store) -> DataFrame:
    """Write one vector per word to `word_vectors` and malformed lines to `malformed_vectors`."""
    lines = materialize(
        lines.withColumn("coefs", F.when(F.isnull("vec"), F.col("coefs")))
    )
    malformed = lines.filter(F.isnull("vec")).drop("vec")
    vectors = get_latest_vectors(lines).withColumn(
        "vec", F.col("vec").cast("array<float>")
    )
    return store.write_tables(word_vectors=vectors, malformed_vectors=malformed)[0]


def ingest_word_vectors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the pretrained vectors into a lookup table, keeping the last valid line per word."""
    store = Store.for_job(spark, data_dir, output_dir, "ingest_word_vectors")
    return save_word_vectors(read_vector_lines(spark, data_dir), store)


def word_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and write a one-based word index for all summaries, ordered by descending frequency."""
    store = Store.for_job(spark, data_dir, output_dir, "word_index")
    index = vocabulary.word_index(read_documents(spark, data_dir), "line_id")
    return store.write_table("word_index", index)


def corpus_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute document, token and distinct word counts and max length, per split and overall."""
    words = read_documents(spark, data_dir).select(
        "split", F.posexplode_outer("tokens").alias("position", "word")
    )
    counts = words.groupBy("split", "word").agg(
        F.count_if(F.zeroifnull("position") == 0).alias("starts"),
        F.count("word").alias("tokens"),
        F.max(F.col("position") + 1).alias("reach"),
    )
    scoped = counts.withColumn("scope", F.explode(F.array("split", F.lit("all")))).drop(
        "split"
    )
    all_scopes = spark.range(1).select(
        F.explode(F.lit(["train", "test", "all"])).alias("scope")
    )
    aggregations = {
        "n_documents": F.sum("starts"),
        "n_empty": F.sum(F.when(F.isnull("word"), F.col("starts"))),
        "n_tokens": F.sum("tokens"),
        "n_words": F.count_distinct("word"),
        "max_length": F.max("reach"),
    }
    by_scope = scoped.unionByName(all_scopes, allowMissingColumns=True).groupBy("scope")
    return by_scope.agg(
        *(F.zeroifnull(expr).alias(name) for name, expr in aggregations.items())
    )


def padded_token_sequences(
    spark: SparkSession, data_dir: str, *, length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Encode the last `length` tokens of each summary as word indices, left-padded with 0."""
    documents = read_documents(spark, data_dir)
    tokens = F.col("tokens")
    index = materialize(vocabulary.word_index(documents, "line_id"))
    # Every word is in the index, so it is safe to truncate before the lookup.
    truncated = documents.select(
        "line_id",
        "split",
        F.size(tokens).alias("n_tokens"),
        take_last(tokens, length).alias("tokens"),
    )
    return vocabulary.encode_sequences(truncated, index, "line_id", length).drop(
        "n_unknown"
    )


def embedding_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each word index to its pretrained vector, using zeros for unknown words and padding."""
    index = vocabulary.word_index(read_documents(spark, data_dir), "line_id")
    vectors = get_latest_vectors(read_vector_lines(spark, data_dir))
    return vocabulary.embedding_table(index, vectors, VECTOR_WIDTH)


def document_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each summary as its mean pretrained word vector; unknown words count as zeros."""
    documents = read_documents(spark, data_dir).select("line_id", "tokens")
    vectors = materialize(get_latest_vectors(read_vector_lines(spark, data_dir)))
    return vocabulary.embed_documents(documents, vectors, "line_id", VECTOR_WIDTH)
