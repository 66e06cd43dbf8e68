"""Build a deduplicated, mixed and tokenised training corpus from raw documents.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR [SENTENCEPIECE_MODEL]

Each stage takes the Spark session, the previous stage's output and the input directory. All stages
except the last return only the `documents` columns. Empty input produces empty output. See each
operator's docstring for how it handles nulls, ties and duplicate rows.
"""

import logging
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.llm import jobs
from modelyard.llm.language_id import LanguageIdentifier
from modelyard.llm.near_dedup import NearDuplicateDetector
from modelyard.llm.piece_model import PieceModel
from modelyard.llm.sentence_pieces import default_model_path
from modelyard.llm.substring_dedup import remove_duplicate_substrings
from modelyard.session import build_session, repartition_small_scan
from modelyard.sources.store import Store

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

log = logging.getLogger(__name__)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier, drop documents in unknown languages and fill in missing labels.

    Documents whose text is null or has no letters are dropped. If no row is labelled, language
    filtering is skipped and all other documents are kept.
    """
    docs = repartition_small_scan(docs.select(*COLUMNS))
    identifier = LanguageIdentifier.fit(docs)
    if not identifier.languages:
        log.warning(
            "no document has a language label, so none is rejected for its language"
        )
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    accepted_df = identifier.identify(docs).filter("not rejected")
    return accepted_df.withColumn("lang", F.coalesce("lang", "lang_pred")).select(
        *COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per cluster."""
    return NearDuplicateDetector().drop(repartition_small_scan(docs.select(*COLUMNS)))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 20-word spans that occurred earlier, and drop documents that lose all their words."""
    deduped_df = remove_duplicate_substrings(
        repartition_small_scan(docs.select(*COLUMNS))
    )
    deduped_df = deduped_df.filter("n_removed = 0 or n_removed < n_words")
    return deduped_df.withColumn("n_chars", F.length("text").cast("long")).select(
        *COLUMNS
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents to meet per-source targets, preserving their ids.

    Documents with no words are dropped. A null source is treated as a separate source.
    """
    return jobs.TRAINING_MIX.mix(repartition_small_scan(docs.select(*COLUMNS)))


def encode_pieces(
    spark: SparkSession, docs: DataFrame, sf_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode each row as SentencePiece ids and decode them back. Null text produces null ids."""
    return jobs.tokenize(repartition_small_scan(docs.select(*COLUMNS)), model_path)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    model_path: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Run all stages on `documents`, checkpointing each to Parquet under its stage name.

    The SentencePiece model is loaded first to fail fast on an invalid path. With `resume`, the
    pipeline restarts from the first stage that is missing from the output directory.
    """
    PieceModel.read(model_path := model_path or default_model_path())
    store = Store.for_job(spark, sf_dir, output_dir, "corpus_pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        options = {"model_path": model_path} if stage is encode_pieces else {}
        if resume := resume and store.has(name):
            docs = store.read_table(name)
        else:
            docs = store.write_table(name, stage(spark, docs, sf_dir, **options))
    return docs


if __name__ == "__main__":
    run(build_session("corpus pipeline"), *sys.argv[1:])
