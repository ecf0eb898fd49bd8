"""Near-duplicate detection for embeddings, using one HNSW index per shard.

1. Identical vectors are deduplicated, and each label is hash-partitioned into bounded-size shards.
2. A task builds a shard's index once, queries it with the shard's own vectors, and saves it.
3. For each pair of shards in a label, a task queries each index with the other shard's vectors.
4. Before each search, the beam width is doubled until recall against brute force meets the target.
5. Candidates are verified in double precision. Tasks emit link counts and a spanning forest instead
   of all matching pairs, and the forests are merged into connected components.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokelake import storage
from spokelake.llm import tasks
from spokelake.llm.hnsw import INSERT_BATCH_SIZE, HnswGraph, paired_inner_products
from spokelake.operators.components import connected_components
from spokelake.operators.lookup import LookupTable
from spokelake.shipping import Batches, map_batches, ship_package
from spokelake.workspace import materialize, new_scratch_folder

_SEARCH_COLUMNS = """
    beam bigint, recall double, forest array<struct<src: bigint, dst: bigint, links: bigint>>"""
_IS_REPRESENTATIVE_SQL = "vec_id <=> coalesce(smallest, vec_id)"


@dataclass(frozen=True)
class SearchConfig:
    """Cosine similarity threshold for linking two vectors, plus HNSW build and search settings."""

    threshold: float = 0.93
    recall: float = 0.97
    """Minimum recall for each search. Every pair is searched in both directions."""
    audited: int = 128
    """Number of real queries, and of synthetic probes, sampled to estimate recall."""
    shard_rows: int = 4096
    degree: int = 16
    build_beam: int = 24
    first_beam: int = 16

    def __post_init__(self) -> None:
        if not (-1 < self.threshold < 1 and 0 < self.recall <= 1 and self.degree > 1):
            raise ValueError(
                "need a threshold inside (-1, 1), a recall in (0, 1], a degree over 1"
            )


@dataclass(frozen=True)
class _Shard:
    nodes: np.ndarray
    copies: np.ndarray
    vectors: np.ndarray
    graph: HnswGraph

    @classmethod
    def build(cls, table: pa.Table, config: SearchConfig) -> _Shard:
        table = table.sort_by("key")
        vectors = (
            pc.list_flatten(table["vector"])
            .to_numpy()
            .reshape(len(table), -1)
            .astype(float)
        )
        # Scaling by a power of two is exact, and prevents overflow and underflow when squaring.
        vectors = np.ldexp(
            vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
        )
        satellite_threshold = max(config.threshold, 0.9)
        graph = HnswGraph.build(
            _l2_normalise(vectors),
            config.degree,
            config.build_beam,
            satellite_threshold,
        )
        return cls(table["node"].to_numpy(), table["copies"].to_numpy(), vectors, graph)

    @classmethod
    def load(cls, path: str) -> _Shard:
        nodes, copies, vectors, hubs, *layers = tasks.load_arrays(path)
        return cls(
            nodes,
            copies,
            vectors,
            HnswGraph(_l2_normalise(vectors).astype(np.float32), hubs, layers),
        )

    def store(self, path: str) -> None:
        graph = self.graph
        tasks.save_arrays(
            path, self.nodes, self.copies, self.vectors, graph.hubs, *graph.layers
        )


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(1e-30)


def tune_beam_width(
    graph: HnswGraph, queries: np.ndarray, config: SearchConfig
) -> tuple[int, float]:
    """Double the beam width until recall against brute force meets the target, and return both.

    Most real queries have no matches and would pass trivially, so recall is also measured on
    synthetic probes: indexed vectors rotated to just within the similarity threshold.
    """
    rng = np.random.default_rng(0)
    targets = graph.units[rng.permutation(np.unique(graph.hubs))[: config.audited]]
    noise = rng.standard_normal(targets.shape)
    orthogonal = _l2_normalise(
        noise - targets * (noise * targets).sum(axis=1, keepdims=True)
    )
    angle = 0.98 * np.arccos(config.threshold)
    probes = _l2_normalise(np.cos(angle) * targets + np.sin(angle) * orthogonal)
    samples = (probes, rng.permutation(queries)[: config.audited])
    ground_truths = [sample @ graph.units.T >= config.threshold for sample in samples]

    def measure_recall(sample: np.ndarray, expected: np.ndarray) -> float:
        sample = sample[expected.any(axis=1)]
        expected = expected[expected.any(axis=1)]
        if not len(sample):
            return 1.0
        true_positives = (
            graph.candidates(sample, config.threshold, beam_width) & expected
        )
        return float((true_positives.sum(axis=1) / expected.sum(axis=1)).mean())

    beam_width = config.first_beam
    while (recall := min(map(measure_recall, samples, ground_truths))) < config.recall:
        if beam_width >= len(graph.units):
            raise ArithmeticError("a beam over the whole graph has missed a link")
        beam_width *= 2
    return beam_width, recall


def _link_shard_pair(
    left_shard: _Shard, right_shard: _Shard, config: SearchConfig
) -> pa.RecordBatch:
    """Join two shards, or a shard with itself, into one row: beam width, recall, spanning forest."""

    def find_candidates(query_shard: _Shard, index_shard: _Shard) -> np.ndarray:
        queries = query_shard.graph.units
        tuning_results.append(tune_beam_width(index_shard.graph, queries, config))
        batches = np.split(
            queries, range(INSERT_BATCH_SIZE, len(queries), INSERT_BATCH_SIZE)
        )
        beam_width = tuning_results[-1][0]
        return np.vstack(
            [
                index_shard.graph.candidates(batch, config.threshold, beam_width)
                for batch in batches
            ]
        )

    tuning_results: list[tuple[int, float]] = []
    mask = find_candidates(left_shard, right_shard)
    mask = (
        np.triu(mask | mask.T, 1)
        if left_shard is right_shard
        else mask | find_candidates(right_shard, left_shard).T
    )
    shards = [left_shard] if left_shard is right_shard else [left_shard, right_shard]
    nodes, copies, vectors = (
        np.concatenate([getattr(shard, name) for shard in shards])
        for name in ("nodes", "copies", "vectors")
    )
    norms = np.linalg.norm(vectors, axis=1)
    forest = tasks.SpanningForest(nodes, copies)
    for start in range(0, len(mask), INSERT_BATCH_SIZE):
        left, right = np.nonzero(mask[start : start + INSERT_BATCH_SIZE])
        left = left + start
        right = right + len(nodes) - len(right_shard.nodes)
        cosines = paired_inner_products(vectors, left, vectors, right) / (
            norms[left] * norms[right]
        )
        forest.add(
            left[cosines >= config.threshold], right[cosines >= config.threshold]
        )
    beam_widths, recalls = zip(*tuning_results)
    edge_list = tasks.to_single_row_list(forest.edges().to_struct_array())
    return pa.record_batch(
        {"beam": [max(beam_widths)], "recall": [min(recalls)], "forest": edge_list}
    )


def _hash_columns(*columns: Column | str) -> Column:
    """Return a 128-bit hash of the columns as a hex string."""
    halves = (
        F.lpad(F.hex(F.xxhash64(F.lit(seed), *columns)), 16, "0") for seed in (1, 2)
    )
    return F.concat(*halves)


class EmbeddingSimilarityJoin:
    """Cosine similarity self-join on ``embeddings`` (``vec_id``, ``embedding`` and ``label``).

    Only vectors with the same label and dimension are compared. A row never matches if its label is
    null, or if its vector is null, empty, all zeros or contains a null or non-finite element. Rows
    with null or duplicate ids are included, and other columns do not affect matching. There are no
    false positives.
    """

    def __init__(
        self, embeddings: DataFrame, config: SearchConfig = SearchConfig()
    ) -> None:
        self._search = config
        is_valid = F.expr("""label IS NOT NULL AND exists(vector, value -> value != 0)
            AND forall(vector, value -> abs(value) < double('inf'))""")
        self._given = embeddings.selectExpr(
            "struct(*) AS row",
            "bigint(vec_id) AS vec_id",
            "embedding AS vector",
            "label",
        ).withColumn("key", F.when(is_valid, _hash_columns("label", "vector")))
        group_key = _hash_columns("label", F.size("vector")).alias("group")
        self._rows = materialize(
            self._given.select("vec_id", "vector", "key", group_key)
        )
        self._distinct = materialize(
            self._rows.filter("key IS NOT NULL")
            .groupBy("key", "group", "vector")
            .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
            .withColumn("node", F.monotonically_increasing_id())
        )

    def audits(self) -> DataFrame:
        """Return the maximum ``beam`` width and minimum ``recall`` for each shard pair searched."""
        return self._searches.select("beam", "recall")

    def components(self) -> DataFrame:
        """Return ``vec_id``, ``n_links``, ``component_id`` and a ``kept`` flag for each input row.

        Each connected component is identified by its smallest id, and rows with that id are kept.
        """
        return self._linked.join(self._rows.select("vec_id", "key"), "key").selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(smallest, vec_id) AS component_id",
            f"{_IS_REPRESENTATIVE_SQL} AS kept",
        )

    def survivors(self) -> DataFrame:
        """Return the input rows that :meth:`components` marks as kept, with all columns unchanged."""
        return (
            self._linked.join(self._given, "key")
            .filter(_IS_REPRESENTATIVE_SQL)
            .select("row.*")
        )

    @cached_property
    def _linked(self) -> LookupTable:
        """Lookup from each linked ``key`` to its ``n_links`` and its component's ``smallest`` id."""
        edges_df = self._searches.select(F.inline("forest"))
        degrees_df = edges_df.groupBy(F.col("src").alias("node")).agg(
            F.sum("links").alias("links")
        )
        linked_df = materialize(
            self._distinct.join(
                degrees_df.join(connected_components(edges_df), "node"), "node", "left"
            )
            .selectExpr(
                "key",
                "first_id",
                "coalesce(component, node) AS component",
                "copies - 1 + coalesce(links, 0) AS n_links",
            )
            .filter("n_links > 0")
        )
        min_ids = LookupTable.of(
            linked_df.groupBy("component").agg(F.min("first_id").alias("smallest"))
        )
        return LookupTable.of(
            min_ids.join(linked_df, "component").select("key", "smallest", "n_links")
        )

    @cached_property
    def _searches(self) -> DataFrame:
        spark = self._rows.sparkSession
        config = self._search
        index_dir = storage.qualify_path(spark, new_scratch_folder(spark))

        def search_within_shard(table: pa.Table) -> pa.Table:
            shard = _Shard.build(table, config)
            if table["shards"][0].as_py() > 1:
                shard.store(f"{index_dir}/{table['group'][0]}-{table['shard'][0]}.npz")
            return pa.table(_link_shard_pair(shard, shard, config))

        def search_across_shards(batches: Batches) -> Batches:
            for pair in (row for batch in batches for row in batch.to_pylist()):
                paths = (
                    f"{index_dir}/{pair['group']}-{pair[side]}.npz"
                    for side in ("low", "high")
                )
                yield _link_shard_pair(*map(_Shard.load, paths), config)

        num_shards = F.ceil(F.col("count") / config.shard_rows).alias("shards")
        group_sizes_df = self._distinct.groupBy("group").count().filter("count > 1")
        shard_counts = LookupTable.of(group_sizes_df.select("group", num_shards))
        sharded_df = shard_counts.join(self._distinct, "group", "inner").withColumn(
            "shard", F.pmod(F.xxhash64("key"), "shards")
        )
        # Searches are CPU-heavy for their input size, so AQE must not coalesce small partitions.
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        ship_package(spark)
        by_shard = sharded_df.repartition(num_partitions, "group", "shard").groupBy(
            "group", "shard"
        )
        within_shard_df = materialize(
            by_shard.applyInArrow(search_within_shard, _SEARCH_COLUMNS)
        )
        shard_pairs_df = (
            shard_counts.rows.filter("shards > 1")
            .selectExpr("group", "explode(sequence(1, shards - 1)) AS high")
            .repartition(num_partitions, "group", "high")
            .selectExpr("*", "explode(sequence(0, high - 1)) AS low")
            .repartition(num_partitions, "group", "low", "high")
        )
        return within_shard_df.union(
            materialize(
                map_batches(shard_pairs_df, search_across_shards, _SEARCH_COLUMNS)
            )
        )
