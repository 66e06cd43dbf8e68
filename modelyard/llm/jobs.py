"""Jobs that apply each corpus operator to a full input table, `<data_dir>/<name>.parquet`.

The SQL constant after a job is its DuckDB reference query; the tests compare the two results.
"""

from dataclasses import replace
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.llm import warc
from modelyard.llm.byte_pairs import BytePairTokenizer
from modelyard.llm.embedding_dedup import link_embeddings
from modelyard.llm.frames import settle
from modelyard.llm.html_extraction import Extractor
from modelyard.llm.language_id import LanguageIdentifier
from modelyard.llm.merkle import Manifest
from modelyard.llm.mixing import Mixture, cyclic_weights
from modelyard.llm.near_dedup import NearDuplicateDetector
from modelyard.llm.nearest_neighbours import nearest_neighbours
from modelyard.llm.periodic_runs import find_runs
from modelyard.llm.sentence_pieces import SentencePieceTokenizer
from modelyard.llm.substring_dedup import remove_duplicate_substrings
from modelyard.llm.url_filter import apply_url_rules
from modelyard.llm.words import normalize_whitespace, word_count
from modelyard.session import repartition_small_scan
from modelyard.sources.store import Store

# URL filter rules for the crawl: (host, path prefix, verdict).
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)

# The training mix targets 1.5x the corpus size, with at most two copies of any document.
TRAINING_MIX = Mixture(cyclic_weights([5, 2, 1]), volume=1.5, max_copies=2)

# Document columns included in the manifest's leaf hashes.
MANIFEST_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read `documents`, `pages` or `embeddings` with enough partitions to use every core."""
    return repartition_small_scan(
        spark.read.parquet(f"{data_dir}/{table_name}.parquet")
    )


def judge_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each page as allowed or blocked using the longest rule that matches its URL."""
    rules = pa.table(
        list(map(list, zip(*URL_RULES))), names=["host", "path", "verdict"]
    )
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    verdicts = apply_url_rules(pages, spark.createDataFrame(rules))
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


URL_VERDICTS_SQL = f"""
WITH rules(host, path, verdict) AS (VALUES {", ".join(map(str, URL_RULES))}),
parts AS (
    SELECT page_id,
        translate(coalesce(regexp_extract(url, '://([^/?#]*)', 1), ''),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages)
SELECT page_id, p.host, p.path, r.host || r.path AS rule, coalesce(verdict, 'allow') AS verdict
FROM parts p LEFT JOIN rules r
    ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1
"""


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 20-word sequence seen earlier and return a digest of the remaining text."""
    deduped = remove_duplicate_substrings(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    digest = F.sha2(normalize_whitespace(F.col("text")), 256).alias("kept_sha256")
    return deduped.select("doc_id", "n_words", "n_removed", digest)


DEDUPLICATED_WORDS_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS sequence FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
    QUALIFY count(*) OVER ahead = 20),
later AS (
    SELECT doc_id, place FROM windows
    QUALIFY row_number() OVER (PARTITION BY sequence ORDER BY doc_id, place) > 1),
removed AS (SELECT doc_id, unnest(range(place, place + 20)) AS place FROM later),
kept AS (
    SELECT doc_id, count(*) AS n, string_agg(word, ' ' ORDER BY place) AS text
    FROM words ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""


def link_near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings linked by cosine similarity >= 0.9 and keep the first of each cluster."""
    return link_embeddings(read_corpus_table(spark, data_dir, "embeddings"))


def group_near_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents that share at least 80% of their five-word shingles."""
    return NearDuplicateDetector().classes(
        read_corpus_table(spark, data_dir, "documents")
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on two thirds of the documents and predict the language of every document."""
    is_held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False)
    )
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", is_held_out
    )
    predictions = LanguageIdentifier.fit(docs.filter("not held_out")).identify(docs)
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def extract_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each page."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return (
        Extractor()
        .fit(pages)
        .extract(pages)
        .select("page_id", "url", "text", "n_chars")
    )


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product, using every 20th embedding as a query."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings.filter(F.col("vec_id") % 20 == 0), embeddings, k=20
    )


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files under `archives`, then read back and index the records."""
    archive_dir = Store.for_job(
        spark, data_dir, output_dir, "archive_pages"
    ).next_folder("archives")
    now = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    records = warc.build_page_records(read_corpus_table(spark, data_dir, "pages"), now)
    warc.write_archives(warc.chunk_records(records), archive_dir)
    return warc.index_records(warc.read_archives(spark, archive_dir)).select(
        warc.extract_page_id(F.col("record_id")).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        warc.extract_page_id(F.col("refers_to")).alias("refers_to"),
    )


ARCHIVED_PAYLOADS_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        sha1(coalesce(html, '')) AS payload_digest
    FROM pages),
linked AS (
    SELECT *, CASE WHEN payload_bytes >= 1000
        THEN nullif(max(page_id) OVER (PARTITION BY payload_digest), page_id) END AS refers_to
    FROM payloads)
SELECT page_id, payload_bytes, payload_digest,
    CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM linked
"""


def tokenize(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Return each row's `doc_id`, `token_ids`, `n_tokens` and whether the ids decode to its text."""
    encoded = SentencePieceTokenizer(model_path).encode(docs)
    return encoded.select("doc_id", "token_ids", "n_tokens", "round_trip")


def tokenize_documents(
    spark: SparkSession, data_dir: str, *, model_path: str | None = None
) -> DataFrame:
    """Encode every document as SentencePiece ids, and check that they decode to its text."""
    return tokenize(read_corpus_table(spark, data_dir, "documents"), model_path)


def plan_training_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the training mix."""
    docs = read_corpus_table(spark, data_dir, "documents")
    word_counts = settle(
        docs.select("doc_id", "source", word_count(F.col("text")).alias("words"))
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return TRAINING_MIX.plan(word_counts, F.col("words")).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def encode_byte_pairs(
    spark: SparkSession, data_dir: str, *, ranks_path: str | None = None
) -> DataFrame:
    """Encode every document as byte-level BPE ids, with each token's starting byte offset."""
    encoded = BytePairTokenizer(ranks_path).encode(
        read_corpus_table(spark, data_dir, "documents")
    )
    return encoded.select("doc_id", "n_tokens", "token_ids", "token_offsets")


def digest_byte_pairs(
    spark: SparkSession, data_dir: str, *, ranks_path: str | None = None
) -> DataFrame:
    """Return SHA-256 digests of each document's byte-level BPE ids and decoded bytes."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return (
        BytePairTokenizer(ranks_path)
        .round_trip(docs)
        .select(
            "doc_id",
            "n_tokens",
            F.sha2("packed_ids", 256).alias("ids_sha256"),
            F.sha2("decoded", 256).alias("decoded_sha256"),
        )
    )


def build_manifest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a Merkle manifest of the documents and return its root and per-language subroots."""
    store = Store.for_job(spark, data_dir, output_dir, "manifest")
    docs = read_corpus_table(spark, data_dir, "documents")
    manifest = Manifest.build(docs, store, "doc_id", "lang", MANIFEST_FIELDS)
    root = F.lit(manifest.root).cast("string").alias("root")
    return manifest.shards.select(F.col("shard.value").alias("lang"), "subroot", root)


def verify_documents(
    spark: SparkSession, data_dir: str, *, manifest_dir: str | None = None
) -> DataFrame:
    """Verify each document against an existing manifest to detect modified documents."""
    manifest = Manifest.load(Store.for_job(spark, data_dir, manifest_dir, "manifest"))
    return manifest.prove(read_corpus_table(spark, data_dir, "documents"))


def list_changed_documents(
    spark: SparkSession,
    data_dir: str,
    *,
    manifest_dir: str | None = None,
    root: str | None = None,
) -> DataFrame:
    """List the documents that were added, removed or changed since a manifest was built.

    The manifest is first audited against the published `root` (default: its stored root), so that
    a change cannot be hidden by also editing the manifest's hashes.
    """
    manifest = Manifest.load(Store.for_job(spark, data_dir, manifest_dir, "manifest"))
    if failure := replace(manifest, root=root or manifest.root).audit().first():
        raise ValueError(
            f"the manifest fails its audit: {failure.fault} at node {failure.node_id}"
        )
    return manifest.changes(read_corpus_table(spark, data_dir, "documents"))


def collapse_periodic_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutively repeated spans in each document and collapse each run to one copy."""
    docs_with_runs = find_runs(read_corpus_table(spark, data_dir, "documents"))
    return docs_with_runs.select("doc_id", "n_words", "runs", "collapsed")


JOBS = (
    judge_page_urls,
    remove_repeated_passages,
    link_near_embeddings,
    group_near_documents,
    identify_languages,
    extract_main_texts,
    search_embeddings,
    archive_pages,
    tokenize_documents,
    plan_training_mix,
    encode_byte_pairs,
    digest_byte_pairs,
    build_manifest,
    verify_documents,
    list_changed_documents,
    collapse_periodic_runs,
)
