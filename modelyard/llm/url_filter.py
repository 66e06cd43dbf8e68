"""URL filtering with allowlists and blocklists of any size.

Every list entry is a canonical URL or a prefix of one. Each page URL is expanded into a few
candidate keys, and a blocked Bloom filter (Putze et al., 2007) discards nearly all unlisted ones.
The remaining candidates go through an exact hash join, which removes the false positives.
Pages with no remaining candidates are never shuffled.
"""

import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.functions.matrices import flatten_lists
from modelyard.limits import BROADCAST_BYTES
from modelyard.llm.frames import pack_row, column, settle, unpack_row
from modelyard.llm.kernels import sizes_to_offsets
from modelyard.operators.joins import lookup_join

ALLOW, BLOCK = "allow", "block"

# A block is one cache line of eight 64-bit words, and a key sets one bit in each of them.
BLOCK_WORDS = 8

# Query parameters used only for traffic attribution.
TRACKING_PARAMETER = r"^(utm_[a-z]+|gclid|fbclid)(=|$)"

# Suffix that marks an exact-match URL key. It cannot occur in a host, path or query.
_EXACT_URL_MARKER = "#"
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _extract_url_part(url: Column, group_index: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL_PARTS_PATTERN, group_index), F.lit(""))


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host from the first `://` to `/`, `?` or `#`; empty if none."""
    return _lower_ascii(_extract_url_part(url, 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`."""
    return _extract_url_part(url, 2)


def canonical_url(url: Column) -> Column:
    """Return host, path and sorted query, without scheme, default port, fragment or tracking."""
    host = F.regexp_replace(url_host(url), r":(80|443)$", "")
    path = F.regexp_replace(url_path(url), r"^$", "/")
    parameters = F.array_remove(F.split(_extract_url_part(url, 3), "&"), "")
    query = F.sort_array(
        F.filter(parameters, lambda param: ~param.rlike(TRACKING_PARAMETER))
    )
    return F.concat_ws(
        "?", F.concat(host, path), F.nullif(F.array_join(query, "&"), F.lit(""))
    )


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A Bloom filter that stores all bits of a key in one row of `blocks`."""

    blocks: np.ndarray

    @classmethod
    def build(cls, keys: DataFrame, bits_per_key: int) -> "BlockedBloomFilter":
        """Build a filter from a DataFrame's `key` column.

        Its size is capped at the broadcast limit; further keys only raise the false positive rate.
        """
        target_blocks = math.ceil(keys.count() * bits_per_key / (64 * BLOCK_WORDS))
        num_blocks = max(
            min(
                target_blocks,
                BROADCAST_BYTES.get(keys.sparkSession) // (8 * BLOCK_WORDS),
            ),
            1,
        )
        hashed = keys.select(cls._locate(F.col("key"), num_blocks).alias("at")).select(
            "at.*"
        )
        words = (
            f"bit_or(shiftleft(1L, int(bits >> {6 * n} & 63)))"
            for n in range(BLOCK_WORDS)
        )
        bitmaps = (
            hashed.groupBy("block")
            .agg(F.array(*map(F.expr, words)).alias("words"))
            .toArrow()
        )
        blocks = np.zeros((num_blocks, BLOCK_WORDS), np.int64)
        blocks[np.asarray(bitmaps["block"])] = flatten_lists(bitmaps["words"]).reshape(
            -1, BLOCK_WORDS
        )
        return cls(blocks)

    @staticmethod
    def _locate(key: Column, num_blocks: int) -> Column:
        block = F.pmod(F.xxhash64(key), F.lit(num_blocks))
        return F.struct(block.alias("block"), F.xxhash64(F.lit(1), key).alias("bits"))

    def might_contain(self, keys: Column) -> Column:
        """Test each key in an array for possible membership, with no false negatives."""
        blocks = self.blocks

        @F.arrow_udf("array<boolean>")
        def probe(hashed: pa.Array) -> pa.Array:
            block, bits = map(np.asarray, hashed.flatten().flatten())
            bit_index = bits[:, None] >> 6 * np.arange(BLOCK_WORDS) & 63
            is_hit = (blocks[block] >> bit_index & 1).all(axis=1)
            offsets = sizes_to_offsets(np.asarray(hashed.value_lengths())).astype(
                np.int32
            )
            return pa.ListArray.from_arrays(offsets, is_hit)

        return probe(F.transform(keys, lambda key: self._locate(key, len(blocks))))


def _build_rule_lookup(rules: DataFrame, blocked_urls: DataFrame | None) -> DataFrame:
    """Return one row per `key` with its `verdict` and, for rules, label count and path length."""
    host = _lower_ascii(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    is_valid = (host != "") & ~host.rlike("[/?#]") & path.rlike(r"\A(/[^?#]*)?\z")
    entries = rules.filter(is_valid & F.col("verdict").isin(ALLOW, BLOCK)).select(
        F.concat(host, path).alias("key"),
        F.size(F.split(host, r"\.")).alias("labels"),
        F.length(path).alias("length"),
        "verdict",
    )
    if blocked_urls is not None:
        key = F.concat(canonical_url(F.col("url")), F.lit(_EXACT_URL_MARKER)).alias(
            "key"
        )
        valid_urls = blocked_urls.filter(url_host(F.col("url")) != "")
        entries = entries.unionByName(
            valid_urls.select(key, F.lit(BLOCK).alias("verdict")), True
        )
    return entries.groupBy("key", "labels", "length").agg(
        F.max("verdict").alias("verdict")
    )


def _candidate_rule_keys(label_counts: list[int], path_lengths: list[int]) -> Column:
    """Combine every host suffix with every path prefix, for the lengths that the rules use."""
    labels = F.split("host", r"\.")
    path = F.col("path")
    counts = F.filter(
        F.lit(label_counts).cast("array<int>"), lambda n: n <= F.size(labels)
    )
    lengths = F.filter(
        F.lit(path_lengths).cast("array<int>"), lambda n: n <= F.length(path)
    )
    hosts = F.transform(counts, lambda n: F.array_join(F.slice(labels, -n, n), "."))
    keys = F.transform(
        hosts, lambda h: F.transform(lengths, lambda n: F.concat(h, F.left(path, n)))
    )
    return F.flatten(keys)


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    blocked_urls: DataFrame | None = None,
    url_column: str = "url",
    default: str = ALLOW,
    bits_per_key: int = 12,
) -> DataFrame:
    """Add `host`, `path`, `rule` and `verdict` columns, replacing any that already exist.

    `rules` has columns `host`, `path` and `verdict`. A rule matches its host and all subdomains if
    its path is a prefix of the URL's path. The longest matching rule applies, with ties resolved to
    `block`. A URL with the same canonical form as a `url` in `blocked_urls` is blocked regardless
    of the rules. Unmatched URLs get a null `rule` and the `default` verdict.

    A URL that is null or has no `://` gets an empty host and path and matches nothing. Rules
    without a host or a known verdict are ignored, and a null rule path matches every path.
    Duplicate pages are preserved, while rules are deduplicated. URLs are never truncated, and empty
    input produces an empty result.
    """
    entries = settle(_build_rule_lookup(rules, blocked_urls))
    bloom = BlockedBloomFilter.build(entries, bits_per_key)
    rule_lengths = entries.agg(F.collect_set("labels"), F.collect_set("length")).first()

    url = column(url_column).cast("string")
    rows = pack_row(pages, url=url, host=url_host(url), path=url_path(url))
    keys = _candidate_rule_keys(*map(sorted, rule_lengths))
    if blocked_urls is not None:
        keys = F.array_append(
            keys, F.concat(canonical_url(F.col("url")), F.lit(_EXACT_URL_MARKER))
        )
    rows = rows.withColumn("keys", keys).withColumn(
        "maybe", bloom.might_contain(F.col("keys"))
    )
    hits = F.filter("keys", lambda _, index: F.col("maybe")[index])
    # Use a generator so the probe runs once; the filters below would re-evaluate a projection.
    rows = rows.select(
        "row", "url", "host", "path", F.explode(F.array(hits)).alias("hits")
    )
    candidates = rows.filter(F.size("hits") > 0)
    unmatched = rows.filter(F.size("hits") == 0)

    lookup_keys = settle(candidates.select("hits").distinct()).withColumn(
        "key", F.explode("hits")
    )
    matches = lookup_keys.join(entries.hint("shuffle_hash"), "key")
    precedence = F.struct(
        F.col("key").endswith(_EXACT_URL_MARKER), F.length("key"), "verdict", "key"
    )
    best_matches = matches.groupBy("hits").agg(F.max(precedence).alias("best"))
    best_matches = settle(best_matches.select("hits", "best.key", "best.verdict"))
    resolved = lookup_join(
        candidates, best_matches, ["hits"], [F.col("row").cast("string")]
    )
    return unpack_row(
        resolved.unionByName(unmatched, allowMissingColumns=True),
        host=F.col("host"),
        path=F.col("path"),
        rule=F.rtrim("key", F.lit(_EXACT_URL_MARKER)),
        verdict=F.coalesce("verdict", F.lit(default)),
    )
