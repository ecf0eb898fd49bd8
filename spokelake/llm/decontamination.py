"""Detect benchmark contamination by greedy string tiling with running Karp-Rabin (Wise, 1993).

The corpus and the benchmark items are joined on seeds (hashed word n-grams) to generate candidate
pairs. Each pair is tiled with its longest common runs first, using each word at most once. Tiles
may appear in any order, so an item is detected even if its sentences were reordered or interleaved
with other text.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict, deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokelake.llm.tables import with_text_key, text_key, sanitise_text
from spokelake.llm.tasks import to_binary_array, split_batches_by_bytes
from spokelake.llm.words import (
    HASH_BASE,
    WHITESPACE_AND_PUNCTUATION_SEPARATORS,
    WordBatch,
    window_hashes,
)
from spokelake.operators.frames import repartition_across_cores
from spokelake.operators.lookup import LookupTable
from spokelake.shipping import Batches, map_batches
from spokelake.workspace import materialize

_UINT64_MASK = 2**64 - 1
# Bit offsets within a seed hash from which its three Bloom filter bit indices are read.
_BLOOM_SHIFTS = (12, 18, 24)
_MATCH_COLUMNS = """
    text_key binary, item_id bigint, coverage double,
    tiles array<struct<item_start: bigint, text_start: bigint, length: bigint>>"""
_TILE_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("item_start", "text_start", "length")]
)


class Tile(NamedTuple):
    """A run of words shared by an item and a text. Offsets and length are measured in words."""

    item_start: int
    text_start: int
    length: int


def _rolling_hashes(
    words: Sequence[int], marked: bytearray, width: int
) -> Iterator[tuple]:
    """Yield the start offset and Karp-Rabin hash of each window of ``width`` unmarked words."""
    base = int(HASH_BASE)
    window_hash = 0
    run_length = 0
    outgoing_weight = pow(base, width, _UINT64_MASK + 1)
    for position, word in enumerate(words):
        if marked[position]:
            window_hash = run_length = 0
            continue
        window_hash = window_hash * base + word
        run_length = run_length + 1
        window_hash = (
            window_hash - words[position - width] * outgoing_weight
            if run_length > width
            else window_hash
        ) & _UINT64_MASK
        if run_length >= width:
            yield position - width + 1, window_hash


def greedy_string_tiling(
    item: list[int], text: list[int], min_length: int
) -> list[Tile]:
    """Find tiles of at least ``min_length`` words, choosing the longest, then earliest in the item.

    The longest unmarked match is found by binary search, and windows with equal hashes are queued.
    Each scan therefore takes linear time, even when both inputs are highly repetitive.
    """
    item_marked = bytearray(len(item))
    text_marked = bytearray(len(text))

    def find_matches(width: int) -> Iterator[Tile]:
        def is_unmarked(marked: bytearray, position: int) -> bool:
            return not (marked[position] or marked[position + width - 1])

        starts_by_hash = defaultdict(deque)
        for text_start, window_hash in _rolling_hashes(text, text_marked, width):
            starts_by_hash[window_hash].append(text_start)
        for item_start, window_hash in list(_rolling_hashes(item, item_marked, width)):
            queue = starts_by_hash[window_hash]
            while queue and not is_unmarked(text_marked, queue[0]):
                queue.popleft()
            for text_start in queue if is_unmarked(item_marked, item_start) else ():
                is_match = (
                    item[item_start : item_start + width]
                    == text[text_start : text_start + width]
                )
                if is_match and is_unmarked(text_marked, text_start):
                    yield Tile(item_start, text_start, width)
                    break

    tiles = []
    widths = range(min_length, min(len(item), len(text)) + 1)
    while num_matching_widths := bisect_left(
        widths, True, key=lambda width: not any(find_matches(width))
    ):
        for item_start, text_start, length in find_matches(
            widths[num_matching_widths - 1]
        ):
            item_marked[item_start : item_start + length] = text_marked[
                text_start : text_start + length
            ] = (b"\1" * length)
            tiles.append(Tile(item_start, text_start, length))
        widths = range(
            min_length, min(widths[num_matching_widths - 1], item_marked.count(0) + 1)
        )
    return sorted(tiles)


def tile_from_seeds(
    item: np.ndarray, shared_seeds: list[dict], width: int
) -> list[Tile]:
    """Tile a text using only each shared seed's text offsets (``starts``) and item ``places``.

    The full text is not needed: it equals the item within each seed, and seeds cover every tile.
    """
    text_positions = np.concatenate([seed["starts"] for seed in shared_seeds])[
        :, None
    ] + np.arange(width)
    item_starts = np.repeat(
        [seed["places"][0] for seed in shared_seeds],
        [len(x["starts"]) for x in shared_seeds],
    )
    offsets, first_indices = np.unique(text_positions, return_index=True)
    words = item[(item_starts[:, None] + np.arange(width)).ravel()[first_indices]]
    # Represent each gap with a single sentinel word that matches nothing.
    gaps = np.flatnonzero(np.diff(offsets) > 1) + 1
    offsets, words = (
        np.insert(values, gaps, 0).tolist() for values in (offsets, words)
    )
    tiles = greedy_string_tiling(item.tolist(), words, width)
    return [tile._replace(text_start=offsets[tile.text_start]) for tile in tiles]


@dataclass(frozen=True)
class _SeedBloomFilter:
    """A Bloom filter of benchmark seeds that drops most non-matching seeds before the join."""

    words: np.ndarray

    @classmethod
    def of(cls, seeds: DataFrame, count: int, max_bytes: int) -> _SeedBloomFilter:
        """Build a filter for ``count`` seeds. Hitting ``max_bytes`` only adds false positives."""
        index_bits = max(1, min(64 * count, max_bytes // 8).bit_length() - 1)
        mask_expr = " | ".join(
            f"shiftleft(1L, int(seed >> {shift} & 63))" for shift in _BLOOM_SHIFTS
        )
        by_word = seeds.groupBy(F.shiftrightunsigned("seed", 64 - index_bits))
        word_indices, masks = (
            by_word.agg(F.expr(f"bit_or({mask_expr})")).toArrow().columns
        )
        words = np.zeros(2**index_bits, np.int64)
        words[word_indices.to_numpy()] = masks.to_numpy()
        return cls(words.view(np.uint64))

    def passing(self, seeds: np.ndarray) -> np.ndarray:
        """Return the indices of all seeds that occur in an item, plus a few false positives."""
        words = self.words.take(
            (seeds >> 65 - len(self.words).bit_length()).view(np.int64)
        )
        indices = np.flatnonzero(words)
        for shift in _BLOOM_SHIFTS:
            indices = indices[words[indices] >> (seeds[indices] >> shift & 63) & 1 == 1]
        return indices


def extract_seeds(
    words: WordBatch, width: int, bloom_filter: _SeedBloomFilter | None = None
) -> pa.RecordBatch:
    """Return one row per text index (``number``) and distinct ``seed``, with its ``starts``."""
    seeds = (window_hashes(words.hashes, width) + np.uint64(width)) * HASH_BASE
    positions = bloom_filter.passing(seeds) if bloom_filter else np.arange(len(seeds))
    text_indices = words.bounds.searchsorted(positions, "right") - 1
    in_bounds = np.flatnonzero(positions + width <= words.bounds[text_indices + 1])
    order = in_bounds[
        np.lexsort((seeds[positions[in_bounds]], text_indices[in_bounds]))
    ]
    positions, text_indices, seeds = (
        positions[order],
        text_indices[order],
        seeds[positions[order]].view(np.int64),
    )
    group_offsets = np.flatnonzero(
        np.diff(text_indices, prepend=-1) | np.diff(seeds, prepend=0)
    )
    starts = pa.ListArray.from_arrays(
        np.append(group_offsets, len(positions)), positions - words.bounds[text_indices]
    )
    return pa.record_batch(
        {
            "number": text_indices[group_offsets],
            "seed": seeds[group_offsets],
            "starts": starts,
        }
    )


def find_benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.5,
    min_tile_length: int = 4,
    index_bytes: int = 32 * 2**20,
) -> DataFrame:
    """Find document-item pairs whose tiles cover at least ``threshold`` of the item's words.

    Returns the document's ``text_key``, the ``item_id``, the ``coverage`` and the ``tiles``. Case
    and punctuation are ignored. An item shorter than ``min_tile_length`` words must match in full.
    Null or empty texts and items never match. Duplicate texts and duplicate items count once.

    The corpus is scanned once regardless of benchmark size. The scan emits only seeds that pass a
    Bloom filter of at most ``index_bytes``, and document text is never shuffled.
    """
    items = LookupTable.of(
        _tokenize_items(benchmark, min_tile_length), widths=F.collect_set("width")
    )
    widths = items.metrics["widths"]
    item_seeds = LookupTable.of(
        _build_item_seeds(items.rows, widths), count=F.count("*")
    )
    bloom_filter = _SeedBloomFilter.of(
        item_seeds.rows, item_seeds.metrics["count"], index_bytes
    )
    corpus_seeds = materialize(_build_corpus_seeds(documents, widths, bloom_filter))
    pairs = (
        item_seeds.join(corpus_seeds, "seed", "inner")
        .groupBy("text_key", "item", "seed_share")
        .agg(F.collect_set(F.struct("places", "starts")).alias("shared"))
    )
    coverage_upper_bound = F.size(F.flatten("shared.places")) * F.col("seed_share")
    filtered_pairs = pairs.filter(coverage_upper_bound >= threshold - 1e-9)
    candidates = items.derive(lambda df: df.drop("text")).join(
        filtered_pairs, "item", "inner"
    )
    tiled = map_batches(
        repartition_across_cores(candidates, "text_key", "item"),
        _tile_candidate_pairs,
        _MATCH_COLUMNS,
    )
    return materialize(tiled.filter(F.col("coverage") >= threshold))


def _tokenize_items(benchmark: DataFrame, min_tile_length: int) -> DataFrame:
    """Return distinct non-empty items with hashed ``words``, an ``item`` ID and a seed ``width``."""

    def hash_words(batches: Batches) -> Batches:
        for batch in split_batches_by_bytes(batches, "text"):
            words = WordBatch.of(batch["text"], WHITESPACE_AND_PUNCTUATION_SEPARATORS)
            yield batch.append_column(
                "words", to_binary_array(words.hashes, words.bounds)
            )

    items = benchmark.select(
        F.col("item_id").cast("long"), sanitise_text().alias("text")
    ).distinct()
    hashed = map_batches(items, hash_words, "item_id bigint, text string, words binary")
    width_expr = f"least(length(words) div 8, {min_tile_length}) AS width"
    return hashed.selectExpr(
        "*", "monotonically_increasing_id() AS item", width_expr
    ).filter("width > 0")


def _build_item_seeds(items: DataFrame, widths: list[int]) -> DataFrame:
    """Return each item's seeds with their offsets (``places``) and the fraction of words spanned."""
    key_column = F.expr(
        "struct(item, width, 8 * width / length(words) AS seed_share) AS key"
    )
    seeds = _extract_seed_rows(items.select(key_column, "text"), widths).filter(
        "width = key.width"
    )
    return seeds.selectExpr("seed", "key.item", "key.seed_share", "starts AS places")


def _build_corpus_seeds(
    documents: DataFrame, widths: list[int], bloom_filter: _SeedBloomFilter
) -> DataFrame:
    texts = documents.select(text_key().alias("key"), sanitise_text().alias("text"))
    return _extract_seed_rows(texts, widths, bloom_filter).selectExpr(
        "key AS text_key", "seed", "starts"
    )


def _extract_seed_rows(
    texts: DataFrame, widths: list[int], bloom_filter: _SeedBloomFilter | None = None
) -> DataFrame:
    """Apply :func:`extract_seeds` to each ``text`` for every ``width``, keeping the row's ``key``."""
    broadcast_filter = texts.sparkSession.sparkContext.broadcast(bloom_filter)

    def extract_seed_batches(batches: Batches) -> Batches:
        for batch in split_batches_by_bytes(batches, "text"):
            words = WordBatch.of(batch["text"], WHITESPACE_AND_PUNCTUATION_SEPARATORS)
            for width in widths:
                seeds = extract_seeds(words, width, broadcast_filter.value)
                keys = batch["key"].take(seeds["number"])
                columns = [
                    keys,
                    np.full(len(seeds), width),
                    seeds["seed"],
                    seeds["starts"],
                ]
                yield pa.record_batch(columns, ["key", "width", "seed", "starts"])

    key_type = texts.schema["key"].dataType.simpleString()
    return map_batches(
        texts,
        extract_seed_batches,
        f"key {key_type}, width bigint, seed bigint, starts array<bigint>",
    )


def _tile_candidate_pairs(batches: Batches) -> Batches:
    for batch in batches:
        tilings, coverages = [], []
        for pair in map(pa.StructScalar.as_py, batch.to_struct_array()):
            item = np.frombuffer(pair["words"], np.uint64)
            tilings.append(tile_from_seeds(item, pair["shared"], pair["width"]))
            coverages.append(sum(tile.length for tile in tilings[-1]) / len(item))
        result_columns = [
            pa.array(coverages, pa.float64()),
            pa.array(tilings, pa.list_(_TILE_TYPE)),
        ]
        column_names = ["text_key", "item_id", "coverage", "tiles"]
        yield pa.record_batch(
            [batch["text_key"], batch["item_id"], *result_columns], column_names
        )


def mark_contaminated(documents: DataFrame, matches: DataFrame) -> DataFrame:
    """Return each row as a ``document`` struct with a ``contaminated`` flag and its best match.

    ``matches`` is the output of :func:`find_benchmark_matches`. The best match has the highest
    ``coverage``, with ties broken by the smallest ``item_id``. Both columns and ``tiles`` are null
    for uncontaminated documents.
    """
    best_match = F.min(
        F.struct((-F.col("coverage")).alias("lack"), "item_id", "coverage", "tiles")
    )
    best_per_text = matches.groupBy("text_key").agg(best_match.alias("best"))
    lookup = LookupTable.of(
        best_per_text.select("text_key", "best.item_id", "best.coverage", "best.tiles")
    )
    return lookup.join(with_text_key(documents), "text_key").select(
        "document",
        F.col("coverage").isNotNull().alias("contaminated"),
        "item_id",
        "coverage",
        "tiles",
    )
