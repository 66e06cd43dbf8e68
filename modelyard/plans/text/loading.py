"""Load raw text files into numbered line tables for the text jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.sources.files import union_in_file_order, find_existing_files
from modelyard.sources.store import Store


def load_text_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    train_file: str = "train.csv",
    test_file: str = "test.csv",
    corpus_file: str = "corpus.txt",
) -> DataFrame:
    """Load the train, test and corpus files into `text_lines`, skipping missing files.

    Lines are left unparsed, including headers, and are numbered across the files in that order.
    """
    store = Store.for_job(spark, data_dir, output_dir, "load_text_files")
    paths = find_existing_files(
        spark, data_dir, train=train_file, test=test_file, corpus=corpus_file
    )
    lines = union_in_file_order(
        {split: spark.read.text(path) for split, path in paths.items()}, "line_id"
    )
    text_lines = lines.select("line_id", "split", F.col("value").alias("line"))
    return store.write_table("text_lines", text_lines)


def load_word_vector_file(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    vectors_file: str = "vectors.txt",
) -> DataFrame:
    """Load `word number number ...` lines from a file or directory into `pretrained_words`.

    Lines are numbered from 1 and split on the first space, with no validation or filtering.
    The part-of-speech column is written as null.
    """
    store = Store.for_job(spark, data_dir, output_dir, "load_word_vector_file")
    lines = union_in_file_order(
        {"vectors": spark.read.text(f"{data_dir}/{vectors_file}")}, "line_no"
    )
    fields = F.split("value", " ", 2)
    pretrained_words = lines.select(
        (F.col("line_no") + 1).alias("line_no"),
        F.get(fields, 0).alias("word"),
        F.get(fields, 1).alias("coefs"),
        F.lit(None).cast("string").alias("pos"),
    )
    return store.write_table("pretrained_words", pretrained_words).drop("pos")
