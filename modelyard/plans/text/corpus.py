"""Word frequencies, word vectors and their 2D projection for the plain-text corpus."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.text import is_capitalised_word, split_words
from modelyard.models.pca import fit_basis
from modelyard.models.word_vectors import SkipGram, count_words, word_vectors
from modelyard.operators.ranking import add_sequential_ids
from modelyard.session import materialize, repartition_small_scan
from modelyard.sources.store import Store
from modelyard.sources.tables import read_table

# Part-of-speech tags for adjectives, proper nouns, and singular and plural nouns.
MAP_WORD_CLASSES = ("JJ", "NNP", "NN", "NNS")
TOP_WORDS = 1000


def read_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus lines and tokenize them into `words`, preserving case and punctuation."""
    lines = repartition_small_scan(
        read_table(spark, data_dir, "text_lines").filter(F.col("split") == "corpus")
    )
    return lines.select("line_id", split_words(F.col("line")).alias("words"))


def _by_frequency() -> list[Column]:
    return [F.desc("n"), F.asc("word")]


def most_frequent_words(words: DataFrame, count: int) -> DataFrame:
    """Return the top `count` words by frequency `n`, breaking ties by code point order."""
    return words.orderBy(_by_frequency()).limit(count)


def flag_map_words(words: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add a `selected` flag for capitalised words tagged as nouns or adjectives in the lexicon."""
    nouns_and_adjectives = lexicon.filter(F.col("pos").isin(*MAP_WORD_CLASSES))
    entries = nouns_and_adjectives.select(F.col("word").alias("entry")).distinct()
    joined = words.join(entries, F.lower("word") == F.col("entry"), "left")
    is_selected = is_capitalised_word(F.col("word")) & F.isnotnull("entry")
    return joined.select(*words.columns, is_selected.alias("selected"))


def top_corpus_words(
    spark: SparkSession, data_dir: str, *, count: int = TOP_WORDS, min_count: int = 10
) -> DataFrame:
    """Rank the most frequent corpus words and flag the capitalised nouns and adjectives."""
    top_words = most_frequent_words(
        count_words(read_corpus(spark, data_dir), min_count), count
    )
    ranked = add_sequential_ids(top_words, _by_frequency(), "place")
    flagged = flag_map_words(ranked, read_table(spark, data_dir, "pretrained_words"))
    return flagged.select("word", F.col("place").cast("int"), "n", "selected")


def train_word_vectors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: SkipGram = SkipGram(),
    retrain: bool = False,
) -> DataFrame:
    """Train skip-gram vectors for the corpus vocabulary and write them to `word_vectors`.

    A rerun loads the saved vectors unless `retrain` is set.
    """
    store = Store.for_job(spark, data_dir, output_dir, "train_word_vectors")
    lines = read_corpus(spark, data_dir)
    return store.fit_or_load(
        "word_vectors", lambda: word_vectors(lines, settings), retrain
    )


def word_map(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    count: int = TOP_WORDS,
) -> DataFrame:
    """Project the capitalised nouns and adjectives among the most frequent words to 2D.

    `x` and `y` are the first two principal components, fitted on the saved vectors of all the
    top `count` words.
    """
    top_words = materialize(
        most_frequent_words(train_word_vectors(spark, data_dir, output_dir), count)
    )
    first_row = top_words.first()
    basis = fit_basis(top_words, "vec", len(first_row.vec) if first_row else 1, k=2)
    selected = flag_map_words(
        top_words, read_table(spark, data_dir, "pretrained_words")
    ).filter("selected")
    projected = selected.withColumn("point", basis.project("vec"))
    x, y = (F.zeroifnull(F.get("point", axis)) for axis in (0, 1))
    return projected.select("word", "n", "vec", x.alias("x"), y.alias("y"))
