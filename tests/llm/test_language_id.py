"""Tests for language identification: held-out accuracy and edge cases."""

import math
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from modelyard.llm import jobs
from modelyard.llm.language_id import LanguageIdentifier
from tests.llm.support import DOCUMENT_SCHEMA, create_df
from tests.support import to_pandas, limits


@pytest.fixture(scope="module")
def documents(spark, small_dir):
    return spark.read.parquet(f"{small_dir}/documents.parquet")


@pytest.fixture(scope="module")
def without_german(documents) -> LanguageIdentifier:
    return LanguageIdentifier.fit(
        documents.where("lang != 'de'"), examples_per_language=100
    )


def test_held_out_documents_are_identified_and_accepted(spark, small_dir, documents):
    result = to_pandas(
        jobs.identify_languages(spark, small_dir).join(documents, "doc_id")
    )
    assert len(result) == documents.count()
    assert result.held_out.tolist() == [
        zlib.crc32(b"%d" % n) % 3 == 1 for n in result.doc_id
    ]
    held_out = result[result.held_out]
    assert (held_out.lang_pred == held_out.lang).mean() >= 0.97
    assert held_out.rejected.mean() <= 0.03
    assert result.score.between(0, 1).all()


def test_scores_match_reference_tf_idf_cosine_similarity(spark):
    train_rows = [
        ("en", "the cat sat"),
        ("en", "The other hat"),
        ("de", "der Hund"),
        ("de", "die Hüte"),
    ]

    def count_ngrams(text):
        words = [f" {word} " for word in text.lower().split()]
        grams = (
            w[i : i + n]
            for w in words
            for n in (1, 2, 3)
            for i in range(len(w) - n + 1)
        )
        return Counter(gram for gram in grams if gram != " ")

    def l2_normalize(vector):
        return Counter(
            {gram: v / math.hypot(*vector.values()) for gram, v in vector.items()}
        )

    def tf_idf(text):
        doc_freq = Counter(
            gram for _, example in train_rows for gram in count_ngrams(example)
        )
        idf = {
            gram: 1 + math.log(5 / (1 + doc_freq[gram])) for gram in count_ngrams(text)
        }
        return l2_normalize(
            {
                gram: (1 + math.log(n)) * idf[gram]
                for gram, n in count_ngrams(text).items()
            }
        )

    def cosine_similarity(text, lang):
        centroid = l2_normalize(
            sum((tf_idf(t) for label, t in train_rows if label == lang), Counter())
        )
        return sum(value * centroid[gram] for gram, value in tf_idf(text).items())

    examples = create_df(spark, train_rows, "lang string, text string")
    model = LanguageIdentifier.fit(examples, clusters=1, feature_bits=20)
    texts = create_df(
        spark, enumerate(["that cat", "die Hunde", "the Hund hat"]), DOCUMENT_SCHEMA
    )
    for row in model.identify(texts).collect():
        score, lang = max(
            (cosine_similarity(row.text, lang), lang) for lang in ("de", "en")
        )
        assert (row.lang_pred, row.score) == (lang, pytest.approx(score, abs=1e-6))


def test_rejects_unseen_language(without_german, documents):
    result = to_pandas(without_german.identify(documents.where("n_chars > 500")))
    assert result[result.lang == "de"].rejected.mean() >= 0.9
    assert result[result.lang != "de"].rejected.mean() <= 0.03


def test_each_language_has_multiple_unit_norm_centroids(without_german):
    assert all(without_german.languages.count(lang) > 1 for lang in ("en", "es", "fr"))
    assert (without_german.centroids**2).sum(axis=0) == pytest.approx(1, abs=1e-4)


def test_model_does_not_depend_on_partitioning(spark, without_german, documents):
    with limits(spark):
        repartitioned = documents.where("lang != 'de'").repartition(5)
        model = LanguageIdentifier.fit(repartitioned, examples_per_language=100)
    assert (model.centroids == without_german.centroids).all()


def test_handles_edge_case_texts_and_column_name_collisions(
    spark, without_german, documents
):
    n_distinct_words = F.size(F.array_distinct(F.split("text", " ")))
    texts = dict(
        documents.groupBy("lang").agg(F.max_by("text", n_distinct_words)).collect()
    )
    mostly_french = texts["en"] + texts["fr"] * 200
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 = ?!\n"),
        (4, "日本語の文章です"),
        (None, mostly_french),
    ]
    docs = create_df(
        spark,
        [(*row, "old") for row in rows + rows[:1]],
        f"{DOCUMENT_SCHEMA}, score string",
    )
    result = without_german.identify(docs).drop("text").collect()
    assert [tuple(row) for row in result[:3] + result[5:]] == [
        (n, "und", 0, True) for n in (1, 2, 3, 1)
    ]
    assert result[3].lang_pred in without_german.languages and result[3].rejected
    assert result[4].lang_pred == "fr" and not result[4].rejected


def test_breaks_ties_alphabetically_and_ignores_invalid_training_rows(spark):
    rows = [
        ("abc", "zz"),
        ("abc", "aa"),
        ("123", "digits"),
        (None, "null"),
        ("xyz", None),
    ]
    docs = create_df(spark, rows, "text string, lang string")
    model = LanguageIdentifier.fit(docs)
    assert model.languages == ("aa", "zz")
    assert model.identify(docs).first().lang_pred == "aa"
    unlabelled = docs.where("lang is null")
    assert (
        LanguageIdentifier.fit(unlabelled).identify(unlabelled).first().lang_pred
        == "und"
    )


def test_sampling_keeps_all_languages_despite_duplicates_and_non_alphabetic_texts(
    spark,
):
    rows = [("the same notice again", "copied")] * 3000 + [("uno dos tres", "buried")]
    rows += [(str(number), "buried") for number in range(3000)]
    docs = create_df(spark, rows, "text string, lang string")
    model = LanguageIdentifier.fit(docs, examples_per_language=10)
    assert model.languages == ("buried", "copied")
    correct_predictions = model.identify(docs).where(
        "not rejected and lang_pred = lang"
    )
    assert correct_predictions.count() == 3001
