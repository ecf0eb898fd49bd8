"""Jaccard similarity self-join on word shingles using an LSH forest (Bawa, Condie and Ganesan, 2005).

1. Deduplicate texts by shingle set, and compute one MinHash label per tree for each set.
2. Shorten the prefix lengths, tree by tree, until a pair at the threshold meets the target recall.
3. Group texts that share a trie node at that depth into bounded-size blocks. Each pair of blocks
   that share a node forms a tile, which splits a skewed node into many evenly sized tasks.
4. Within a skewed node, texts close to a pivot are guaranteed to match each other, so no tiles
   are generated among them; see :mod:`spokelake.llm.crowds`.
5. Within each tile, sort the labels into tries and search upward from the leaves until the target
   recall is met. Verify the resulting candidate pairs against the exact shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from spokelake.llm import tasks
from spokelake.llm.crowds import block_count, block_pairs, assign_cores
from spokelake.llm.tables import with_text_key, text_key, sanitise_text
from spokelake.llm.words import WordBatch, mix64, window_hashes
from spokelake.operators.components import connected_components
from spokelake.operators.lookup import LookupTable
from spokelake.shipping import Batches, map_batches
from spokelake.workspace import materialize

_LABEL_DIGIT_DTYPE = np.dtype(">u2")
_SKETCH_COLUMNS = (
    "doc_id bigint, text_key binary, set_key binary, size bigint, labels binary"
)


@dataclass(frozen=True)
class LshForestConfig:
    """Similarity settings and LSH forest parameters."""

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.9999
    trees: int = 32
    depth: int = 8
    block_texts: int = 256

    def prefix_lengths(self) -> list[int]:
        """Return the longest per-tree prefix lengths that meet the target recall at the threshold."""
        lengths = [self.depth] * self.trees
        while (
            math.prod(1 - self.threshold**length for length in lengths)
            > 1 - self.recall
        ):
            if max(lengths) == 1:
                raise ValueError("this recall needs more trees at this threshold")
            lengths[lengths.index(max(lengths))] -= 1
        return lengths

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's sorted, distinct shingle hashes. A too-short text is a single shingle."""
        words = WordBatch.of(texts)
        shingle_hashes = mix64(window_hashes(words.hashes, self.shingle_words))
        for start, end in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
            if end - start < self.shingle_words:
                yield np.array(
                    [xxhash.xxh3_64_intdigest(words.hashes[start:end])], np.uint64
                )
            else:
                sorted_hashes = np.sort(
                    shingle_hashes[start : end - self.shingle_words + 1]
                )
                yield sorted_hashes[
                    np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])
                ]

    def labeller(self) -> Callable[[np.ndarray], bytes]:
        """Return a function that maps a shingle set to its labels, one 16-bit MinHash per digit."""
        num_hashes = self.trees * self.depth
        multipliers = (
            mix64(np.arange(1, num_hashes + 1, dtype=np.uint64)).astype(np.uint32) | 1
        )
        buffer = np.empty((num_hashes, 512), np.uint32)

        def compute_labels(shingles: np.ndarray) -> bytes:
            values = shingles.astype(np.uint32) | 1
            min_hashes = np.full(num_hashes, 2**32 - 1, np.uint32)
            for start in range(0, len(values), 512):
                chunk = values[start : start + 512]
                permuted = np.multiply(
                    multipliers[:, None], chunk, out=buffer[:, : len(chunk)]
                )
                np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
            return (min_hashes >> 1).astype(_LABEL_DIGIT_DTYPE).tobytes()

        return compute_labels

    def descend(self, labels: np.ndarray, eligible_pairs: np.ndarray) -> np.ndarray:
        """Return a mask of the ``eligible_pairs`` whose ``labels`` collide in at least one trie.

        A trie node is a run of sorted labels with a common prefix. The search for a text stops once
        all its eligible pairs have collided, or at the prefix length that meets the target recall.
        """
        digits = labels.view(_LABEL_DIGIT_DTYPE).reshape(
            len(labels), self.trees, self.depth
        )
        order = np.argsort(
            labels.view(f"S{self.depth * _LABEL_DIGIT_DTYPE.itemsize}"), axis=0
        )
        sorted_digits = np.take_along_axis(digits, order[:, :, None], axis=0)
        common_lengths = np.zeros(order.shape, np.int64)
        common_lengths[1:] = np.logical_and.accumulate(
            sorted_digits[1:] == sorted_digits[:-1], axis=2
        ).sum(axis=2)
        min_lengths = np.array(self.prefix_lengths())
        pending = eligible_pairs.copy()
        node_ids = np.empty(order.shape, np.int32)
        for length in range(self.depth, min_lengths.min() - 1, -1):
            active_rows = np.flatnonzero(pending.any(axis=1))
            if not len(active_rows):
                break
            run_ids = np.cumsum(
                common_lengths < np.maximum(length, min_lengths), axis=0
            )
            np.put_along_axis(node_ids, order, run_ids, axis=0)
            pending[active_rows] &= (node_ids[active_rows, None] != node_ids).all(
                axis=2
            )
        return eligible_pairs & ~pending

    def links(self, tile: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row indices and exact Jaccard similarity of each matching pair in a tile."""
        data, offsets = tasks.to_bytes_and_offsets(tile["shingles"].combine_chunks())
        sizes = np.diff(offsets) // 8
        block_ids = tile["block"].to_numpy()
        is_pair = block_ids[:, None] < block_ids
        if tile["low"][0] == tile["high"][0]:
            is_pair = np.triu(np.ones_like(is_pair), 1)
        max_similarity = np.minimum.outer(sizes, sizes) / np.maximum.outer(sizes, sizes)
        labels = tasks.to_bytes_and_offsets(tile["labels"].combine_chunks())[0].reshape(
            len(tile), -1
        )
        left, right = np.nonzero(
            self.descend(labels, is_pair & (max_similarity >= self.threshold))
        )
        overlap = (
            _pairwise_intersection_sizes(data.view(np.uint64), sizes)[left, right]
            if len(left)
            else left
        )
        similarity = overlap / (sizes[left] + sizes[right] - overlap)
        is_match = similarity >= self.threshold
        return left[is_match], right[is_match], similarity[is_match]


def _pairwise_intersection_sizes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Count the shingles shared by each pair of distinct sets, using incidence matrix products."""
    order = np.argsort(shingles)
    sorted_shingles = shingles[order]
    set_ids = np.repeat(np.arange(len(sizes)), sizes)[order]
    is_repeat = np.append(False, sorted_shingles[1:] == sorted_shingles[:-1])
    is_shared = is_repeat | np.append(is_repeat[1:], False)
    columns = np.cumsum(~is_repeat[is_shared]) - 1
    set_ids = set_ids[is_shared]
    intersections = np.zeros((len(sizes), len(sizes)), np.int64)
    chunk_size = 4096
    for start in range(0, columns[-1] + 1 if len(columns) else 0, chunk_size):
        entries = slice(*columns.searchsorted([start, start + chunk_size]))
        incidence = np.zeros(
            (len(sizes), min(chunk_size, columns[-1] + 1 - start)), np.float32
        )
        incidence[set_ids[entries], columns[entries] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections


def _leaders(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest row index in the connected component of each of ``count`` rows."""
    roots = np.arange(count)
    while (roots[left] != roots[right]).any():
        min_roots = np.minimum(roots[left], roots[right])
        for endpoints in (left, right):
            np.minimum.at(roots, endpoints, min_roots)
        roots = roots[roots]
    return roots


class JaccardJoin:
    """Self-join of ``documents`` that matches texts whose Jaccard similarity meets the threshold.

    Texts are split on whitespace and lowercased. A text shorter than one shingle only matches
    texts with the same words, so null, empty and blank texts are duplicates of each other. Every
    row counts as a document, even if its ``doc_id`` is null or duplicated. There are no false
    positives. A pair at the threshold is missed with probability ``1 - recall``, and more similar
    pairs are missed far less often.
    """

    def __init__(
        self, documents: DataFrame, forest: LshForestConfig = LshForestConfig()
    ) -> None:
        self._documents, self._forest = documents, forest
        self._texts = documents.select(
            F.col("doc_id").cast("long"),
            text_key().alias("text_key"),
            sanitise_text().alias("text"),
        )
        self._sketches = _compute_sketches(self._texts, forest)
        sort_key = F.struct(
            F.col("doc_id").isNull().alias("nameless"), "doc_id", "text_key"
        )
        self._sets = materialize(
            self._sketches.groupBy("set_key")
            .agg(
                F.min(sort_key).alias("first"),
                F.count("*").alias("copies"),
                *(F.min(name).alias(name) for name in ("size", "labels")),
            )
            .withColumn("node", F.monotonically_increasing_id())
        )

    def pairs(self) -> DataFrame:
        """Return ``left_id``, ``right_id`` and ``jaccard`` for matching distinct shingle sets.

        Each set is represented by its smallest ``doc_id``.
        """
        forest = self._forest

        def find_tile_pairs(tile: pa.Table) -> pa.Table:
            left, right, similarity = forest.links(tile)
            doc_ids = tile["doc_id"]
            return pa.table(
                {
                    "a": doc_ids.take(left),
                    "b": doc_ids.take(right),
                    "jaccard": similarity,
                }
            )

        tiles = _group_by_block_pair(
            self._members.withColumn("core", F.lit(None).cast("long"))
        )
        pairs_df = tiles.applyInArrow(
            find_tile_pairs, "a bigint, b bigint, jaccard double"
        )
        return pairs_df.selectExpr(
            "least(a, b) AS left_id", "greatest(a, b) AS right_id", "jaccard"
        )

    def classes(self) -> DataFrame:
        """Return each row's ``doc_id``, ``class_id`` and ``n_links`` (number of other rows matched).

        A class is a connected component of matches, identified by its smallest ``doc_id``.
        Individual pairs are never materialized as rows.
        """
        class_lookup = self._classes().derive(
            lambda df: df.select(
                "set_key", F.col("kept.doc_id").alias("class_id"), "n_links"
            )
        )
        return class_lookup.join(
            self._sketches.select("doc_id", "set_key"), "set_key"
        ).select(
            "doc_id",
            F.coalesce("class_id", "doc_id").alias("class_id"),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
        )

    def survivors(self) -> DataFrame:
        """Deduplicate the documents, keeping all columns of one row per class (the smallest id)."""
        keys_df = self._sketches.select("text_key", "set_key")
        members_df = self._classes().join(keys_df, "set_key", "inner")
        representative_lookup = LookupTable.of(
            members_df.select("text_key", "kept").distinct()
        )
        joined_df = representative_lookup.join(
            with_text_key(self._documents), "text_key"
        )
        is_representative = F.expr(
            "kept.text_key = text_key AND kept.doc_id <=> document.doc_id"
        )
        representatives_df = joined_df.filter(is_representative).dropDuplicates(
            ["text_key"]
        )
        return (
            joined_df.filter(F.col("kept").isNull())
            .union(representatives_df)
            .select("document.*")
        )

    def _classes(self) -> LookupTable:
        """Map each ``set_key`` with matches to its ``n_links`` and class representative, ``kept``."""
        forest = self._forest

        def aggregate_tile_edges(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by("node")
            left, right, _ = forest.links(tile)
            nodes = tile["node"].to_numpy()
            copies = tile["copies"].to_numpy()
            degrees = np.zeros(len(tile), np.int64)
            np.add.at(degrees, left, copies[right])
            np.add.at(degrees, right, copies[left])
            roots = nodes[_leaders(len(tile), left, right)]
            return pa.table({"src": nodes, "dst": roots, "links": degrees}).filter(
                degrees > 0
            )

        members_df = assign_cores(self._members, forest.threshold, forest.block_texts)
        edges_df = materialize(
            _group_by_block_pair(members_df)
            .applyInArrow(aggregate_tile_edges, "src bigint, dst bigint, links bigint")
            .union(
                members_df.filter("core_links > 0").select(
                    "node", "leader", "core_links"
                )
            )
            .groupBy("src", "dst")
            .agg(F.sum("links").alias("links"))
        )
        degrees_df = edges_df.groupBy(F.col("src").alias("node")).agg(
            F.sum("links").alias("links")
        )
        matched_df = materialize(
            self._sets.select("node", "set_key", "first", "copies")
            .join(
                degrees_df.join(connected_components(edges_df), "node"), "node", "left"
            )
            .select(
                "set_key",
                "first",
                F.coalesce("component", "node").alias("component"),
                F.expr("copies - 1 + coalesce(links, 0) AS n_links"),
            )
            .filter("n_links > 0")
        )
        representative_lookup = LookupTable.of(
            matched_df.groupBy("component").agg(F.min("first").alias("kept"))
        )
        return LookupTable.of(
            representative_lookup.join(matched_df, "component").select(
                "set_key", "kept", "n_links"
            )
        )

    @cached_property
    def _members(self) -> DataFrame:
        """Sets that share a trie node with another set, with their shingles, nodes and ``block``.

        Each set is assigned to a block of its largest trie node, so dense clusters fill whole blocks.
        """
        forest = self._forest
        trie_node = F.explode(_trie_node_hashes(forest)).alias("trie_node")
        entries_df = self._sets.select("node", "size", trie_node)
        node_stats_df = entries_df.groupBy("trie_node").agg(
            F.count("*").alias("sets"), F.sum("size").alias("volume")
        )
        collisions_df = LookupTable.of(node_stats_df.filter("sets > 1")).join(
            entries_df, "trie_node", "inner"
        )
        assignments_df = collisions_df.groupBy("node").agg(
            F.max(F.struct("sets", "volume", "trie_node")).alias("home"),
            F.collect_list("trie_node").alias("trie_nodes"),
        )
        salt = F.pmod("draw", block_count("home", forest.block_texts))
        candidates_df = materialize(
            assignments_df.join(self._sets, "node")
            .selectExpr(
                "*", "first.doc_id", "first.text_key", "xxhash64(set_key) AS draw"
            )
            .withColumn("block", F.xxhash64("home.trie_node", salt))
            .drop("first", "set_key")
        )

        def compute_shingles(batches: Batches) -> Batches:
            for batch in tasks.split_batches_by_bytes(batches, "text"):
                encoded_sets = [
                    shingles.tobytes()
                    for shingles in forest.shingle_sets(batch["text"])
                ]
                yield batch.drop_columns("text").append_column(
                    "shingles", pa.array(encoded_sets)
                )

        candidate_lookup = LookupTable.of(
            candidates_df.select("text_key", "node", F.col("doc_id").alias("first_id"))
        )
        texts_df = candidate_lookup.join(self._texts, "text_key", "inner").filter(
            "doc_id <=> first_id"
        )
        schema = "node bigint, shingles binary"
        shingles_df = map_batches(
            texts_df.select("node", "text"), compute_shingles, schema
        )
        return materialize(
            candidates_df.drop("text_key").join(
                shingles_df.dropDuplicates(["node"]), "node"
            )
        )


def _group_by_block_pair(members_df: DataFrame) -> GroupedData:
    """Group texts into tiles, keyed by the ``low`` and ``high`` block."""
    block = F.explode(F.array_distinct(F.array("low", "high")))
    tile_blocks_df = block_pairs(members_df).withColumn("block", block)
    tiles_df = members_df.join(tile_blocks_df, "block").filter(
        F.arrays_overlap("trie_nodes", "shared_nodes")
    )
    tiles_df = tiles_df.select(
        "low", "high", "block", "node", "doc_id", "copies", "labels", "shingles"
    )
    # Tiles are compute-heavy for their size in bytes, so AQE must not coalesce small partitions.
    num_partitions = int(
        members_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return tiles_df.repartition(num_partitions, "low", "high").groupBy("low", "high")


def _trie_node_hashes(forest: LshForestConfig) -> Column:
    """Hash each tree's ``labels`` prefix to identify its trie node at the target-recall depth."""
    digit_bytes = _LABEL_DIGIT_DTYPE.itemsize
    prefixes = (
        F.substring(
            "labels", tree * forest.depth * digit_bytes + 1, length * digit_bytes
        )
        for tree, length in enumerate(forest.prefix_lengths())
    )
    return F.array(
        *(F.xxhash64(F.lit(tree), prefix) for tree, prefix in enumerate(prefixes))
    )


def _compute_sketches(texts_df: DataFrame, forest: LshForestConfig) -> DataFrame:
    """Replace each row's text with the digest, size and MinHash labels of its shingle set."""

    def sketch_batches(batches: Batches) -> Batches:
        compute_labels = forest.labeller()
        for batch in tasks.split_batches_by_bytes(batches, "text"):
            shingle_sets = forest.shingle_sets(batch["text"])
            rows = [
                (xxhash.xxh3_128_digest(hashes), len(hashes), compute_labels(hashes))
                for hashes in shingle_sets
            ]
            sketches = tasks.to_record_batch(
                rows, "set_key binary, size bigint, labels binary"
            )
            passthrough = batch.drop_columns("text")
            names = passthrough.schema.names + sketches.schema.names
            yield pa.record_batch(passthrough.columns + sketches.columns, names)

    return materialize(map_batches(texts_df, sketch_batches, _SKETCH_COLUMNS))
