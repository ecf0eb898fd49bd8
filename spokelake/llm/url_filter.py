"""Filter URLs against a rule list of any size, using only built-in Spark functions.

Each URL is expanded into the few lookup keys that could match it. A blocked Bloom filter of the
list (Putze, Sanders and Singler, 2007) prefilters those keys, and only the possible matches reach
an exact hash join, which removes the false positives.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokelake.functions.columns import typed_literal
from spokelake.functions.text import lower_ascii
from spokelake.operators.lookup import LookupTable
from spokelake.workspace import materialize

WORDS_PER_BLOCK = 8
BLOCK_BYTES = 8 * WORDS_PER_BLOCK
# Maximum number of labels in a DNS host name.
MAX_HOST_LABELS = 127
# Query parameters used only for click tracking.
TRACKING_PARAMETER_PATTERN = r"^(utm_[a-z]+|fbclid|gclid|msclkid)(=|$)"

# Matches an HTML title containing three consecutive symbols, such as "!!!" or "$$$".
SPAM_TITLE_PATTERN = r"(?i)<title>[^<]*[!#$%*]{3}"

_URL_PARTS_PATTERN = r"(?s)://([^/?#]*)([^?#]*)(?:\?([^#]*))?"


def _extract_url_part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL_PARTS_PATTERN, group), F.lit(""))


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host: from the first ``://`` up to ``/``, ``?`` or ``#``."""
    return lower_ascii(_extract_url_part(url, 1))


def extract_path(url: Column) -> Column:
    """Extract the path: from the end of the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def canonical_url(url: Column) -> Column:
    """Normalize a URL to its host, path and sorted query parameters.

    Drops the scheme, ``www.``, default port, tracking parameters and fragment.
    """
    host = F.regexp_replace(extract_host(url), r"^www\.|\.?(:80|:443)?\z", "")
    parameters = F.filter(
        F.split(_extract_url_part(url, 3), "&"),
        lambda param: (param != "") & ~param.rlike(TRACKING_PARAMETER_PATTERN),
    )
    query = F.nullif(F.array_join(F.array_sort(parameters), "&"), F.lit(""))
    path = F.coalesce(F.nullif(extract_path(url), F.lit("")), F.lit("/"))
    return F.concat_ws("?", F.concat(host, path), query)


def find_spam_urls(pages: DataFrame) -> DataFrame:
    """Return the ``url`` of every crawled page with a spam title, for use as a blocklist.

    The blocklist also matches other URLs with the same canonical form, regardless of their content.
    """
    return pages.filter(F.col("html").rlike(SPAM_TITLE_PATTERN)).select("url")


@dataclass(frozen=True)
class BlockedBloomFilter:
    """Bloom filter where a key sets one bit in each of the eight words of a cache-line block."""

    blocks: DataFrame
    block_count: int

    @classmethod
    def of(cls, keys: DataFrame, count: int, bits_per_key: int, max_bytes: int):
        """Build a filter from the ``count`` values of the ``key`` column.

        Its size is capped at ``max_bytes``; beyond that, more keys raise the false positive rate.
        """
        target_blocks = math.ceil(count * bits_per_key / (8 * BLOCK_BYTES))
        block_count = max(1, min(target_blocks, max_bytes // BLOCK_BYTES))
        words = [F.bit_or(bit).alias(name) for name, bit in cls._bits().items()]
        return cls(
            materialize(keys.groupBy(cls._block(block_count)).agg(*words)), block_count
        )

    @staticmethod
    def _block(block_count: int) -> Column:
        return F.pmod(F.xxhash64("key"), F.lit(block_count)).alias("block")

    @staticmethod
    def _bits() -> dict[str, Column]:
        return {
            f"word{word}": F.expr(
                f"shiftleft(1L, int(xxhash64(1, key) >> {6 * word} & 63))"
            )
            for word in range(WORDS_PER_BLOCK)
        }

    def possible_hits(self, probes_df: DataFrame) -> DataFrame:
        """Return the rows whose ``key`` may be in the filter: all matches, plus false positives."""
        all_bits_set = reduce(
            Column.__and__,
            (F.col(name).bitwiseAND(bit) != 0 for name, bit in self._bits().items()),
        )
        with_block_df = probes_df.select("*", self._block(self.block_count))
        return (
            with_block_df.join(F.broadcast(self.blocks), "block")
            .filter(all_bits_set)
            .select(probes_df.columns)
        )


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    blocked_urls: DataFrame | None = None,
    bits_per_key: int = 16,
    max_filter_bytes: int = 32 * 2**20,
) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``path``, matched ``rule`` and ``verdict``.

    ``rules`` have a ``host``, a ``path`` and a ``verdict`` of allow or block. A rule matches its
    host and all subdomains if its path is a prefix of the URL's path. The longest rule takes
    precedence, then the longer host, then block over allow. A page that matches no rule has a null
    rule; it is blocked if its canonical URL equals that of a ``url`` in ``blocked_urls``, and
    allowed otherwise.

    A null URL, or one without ``://``, has an empty host and path and is allowed. Rules with no
    host or an unknown verdict are ignored, and a null path is treated as empty. A rule whose host
    has more than ``MAX_HOST_LABELS`` labels raises ``ValueError``. Every row is evaluated,
    including duplicates; other columns are not read.
    """
    lookup = LookupTable.of(
        _build_lookup_entries(rules, blocked_urls),
        count=F.count("*"),
        labels=F.max("labels"),
        path_lengths=F.collect_set("path_length"),
    )
    metrics = lookup.metrics
    if (metrics["labels"] or 0) > MAX_HOST_LABELS:
        raise ValueError(f"a rule's host has more than {MAX_HOST_LABELS} labels")
    bloom = BlockedBloomFilter.of(
        lookup.rows, metrics["count"], bits_per_key, max_filter_bytes
    )

    url = F.col("url")
    max_labels = metrics["labels"] or 1
    path_lengths = metrics["path_lengths"]
    canonical = F.lit("") if blocked_urls is None else canonical_url(url)
    # URLs that are equal in every part an entry can match share one join key and one verdict.
    key_parts = F.substring_index("host", ".", -max_labels), F.left(
        "path", F.lit(max(path_lengths, default=0))
    )
    parsed_df = pages.select(
        "page_id",
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        canonical.alias("whole"),
    ).withColumn("address", F.unhex(F.sha2(F.concat_ws("#", *key_parts, "whole"), 256)))
    keys = _candidate_rule_keys(max_labels, path_lengths)
    if blocked_urls is not None:
        keys = F.array_append(keys, F.col("whole"))
    probes_df = parsed_df.filter("host != ''").select(
        "address", F.explode(keys).alias("key")
    )

    matches_df = lookup.join(bloom.possible_hits(probes_df), "key", "inner")
    precedence = F.struct(F.length("rule").alias("length"), "labels", "verdict", "rule")
    best_match_df = matches_df.groupBy("address").agg(F.max(precedence).alias("best"))
    joined_df = LookupTable.of(
        best_match_df.select("address", "best.rule", "best.verdict")
    ).join(parsed_df, "address")
    verdict = F.coalesce("verdict", F.lit("allow")).alias("verdict")
    return joined_df.select("page_id", "host", "path", "rule", verdict)


def _build_lookup_entries(
    rules: DataFrame, blocked_urls: DataFrame | None
) -> DataFrame:
    """Combine rules and blocked URLs into one row per ``key``.

    Rule keys have a ``#`` after the host, so they never collide with canonical URLs.
    """
    host = lower_ascii(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    entries_df = rules.filter(
        (host != "") & F.col("verdict").isin("allow", "block")
    ).select(
        F.concat_ws("#", host, path).alias("key"),
        F.concat(host, path).alias("rule"),
        F.size(F.split(host, r"\.")).alias("labels"),
        F.length(path).alias("path_length"),
        "verdict",
    )
    if blocked_urls is not None:
        blocklist_df = blocked_urls.filter(extract_host(F.col("url")) != "").select(
            canonical_url(F.col("url")).alias("key"), F.lit("block").alias("verdict")
        )
        entries_df = entries_df.unionByName(blocklist_df, allowMissingColumns=True)
    group_columns = ("key", "rule", "labels", "path_length")
    return entries_df.groupBy(*group_columns).agg(F.max("verdict").alias("verdict"))


def _candidate_rule_keys(max_labels: int, path_lengths: list[int]) -> Column:
    """Build a key for each host suffix and path prefix pair, limited to the lengths rules use."""
    num_labels = F.least(F.size(F.split("host", r"\.")), F.lit(max_labels))
    host_suffixes = F.transform(
        F.sequence(F.lit(1), num_labels),
        lambda count: F.call_function(
            "substring_index", F.col("host"), F.lit("."), -count
        ),
    )
    prefix_lengths = F.filter(
        typed_literal(path_lengths, "array<int>"), lambda n: n <= F.length("path")
    )
    return F.flatten(
        F.transform(
            host_suffixes,
            lambda host: F.transform(
                prefix_lengths, lambda n: F.concat_ws("#", host, F.left("path", n))
            ),
        )
    )
