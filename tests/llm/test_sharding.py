import random
from collections import Counter, defaultdict
from itertools import accumulate

import pytest

from spokelake.llm.sharding import assign_shards
from tests.llm.corpus import documents, make_edge_case_documents
from tests.support import records

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string, year double"


def group_by_shard(df):
    shards = defaultdict(list)
    for row in records(df):
        shards[row["shard"]].append(row)
    for shard_rows in shards.values():
        assert sorted(row["slot"] for row in shard_rows) == list(range(len(shard_rows)))
    return shards


def test_shards_are_balanced_with_skewed_source_and_text(spark, salted):
    rng = random.Random(0)
    years = [None, float("nan"), float("inf"), *map(float, range(2000, 2020))]
    rows = [
        (
            n,
            f"{n // 8:{20 + n // 8 % 90}}" if n % 3 else "hot" * 20,
            source,
            rng.choice(years),
        )
        for n, source in enumerate(rng.choices(["hot"] * 9 + ["a", "b", None], k=6000))
    ]
    total_size = sum(len(text) + 1 for _, text, _, _ in rows)
    df = spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    sharded_df = assign_shards(
        df, ["source", "year"], total_size // 6 + 1, keep=["doc_id", "text"]
    )
    shards = group_by_shard(sharded_df)
    sizes = [sum(row["size"] for row in shards[shard]) for shard in range(6)]
    assert sum(sizes) == total_size and sizes == pytest.approx(
        [total_size / 6] * 6, rel=0.02
    )
    shards_per_text = Counter(
        text
        for shard_rows in shards.values()
        for text in {x["text"] for x in shard_rows}
    )
    # Each of the five shard boundaries can split one group of identical texts.
    assert (
        shards_per_text["hot" * 20] > 1
        and sum(shards_per_text.values()) - len(shards_per_text) <= 5
    )


def reference_tree_sharding(points, num_shards, first_shard=0):
    """Map each doc ID to its shard, given (doc_id, size, x, y) points with x and y scaled to [0, 1]."""
    if num_shards == 1:
        return {doc_id: first_shard for doc_id, *_ in points}
    axis = max(
        (2, 3),
        key=lambda dim: max(x[dim] for x in points) - min(x[dim] for x in points),
    )
    points, num_left_shards = (
        sorted(points, key=lambda point: point[axis]),
        num_shards // 2,
    )
    cumulative_sizes = [0, *accumulate(point[1] for point in points)]
    target_size = cumulative_sizes[-1] * num_left_shards // num_shards
    split_index = min(
        range(len(cumulative_sizes)),
        key=lambda i: (abs(cumulative_sizes[i] - target_size), -i),
    )
    left = reference_tree_sharding(points[:split_index], num_left_shards, first_shard)
    return left | reference_tree_sharding(
        points[split_index:],
        num_shards - num_left_shards,
        first_shard + num_left_shards,
    )


def test_shards_match_sequential_kd_tree(spark):
    rng = random.Random(1)
    xs, ys = ([0, 10_000, *rng.sample(range(1, 10_000), 298)] for _ in range(2))
    rows = [
        (n, f"{n:{rng.randint(4, 99)}}", x, y) for n, (x, y) in enumerate(zip(xs, ys))
    ]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, x bigint, y bigint")
    actual = dict(
        assign_shards(df, ["x", "y"], shards=7).select("doc_id", "shard").collect()
    )
    points = [(n, len(text) + 1, x / 10_000, y / 10_000) for n, text, x, y in rows]
    assert actual == reference_tree_sharding(points, 7)


def test_output_columns_override_kept_columns_with_same_name(spark):
    sharded_df = assign_shards(
        documents(spark, [(1, "é")]), ["lang"], keep=["doc_id", "size", "shard"]
    )
    assert records(sharded_df) == [{"doc_id": 1, "size": 3, "shard": 0, "slot": 0}]


def test_splits_node_at_weighted_median_of_widest_dimension(spark):
    rows = [(n, f"{n:{99 if n < 10 else 9}}", "same", float(n)) for n in range(110)]
    sharded_df = assign_shards(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA), ["source", "year"], shards=2
    )
    assert sorted(row["doc_id"] for row in group_by_shard(sharded_df)[0]) == list(
        range(10)
    )


@pytest.mark.parametrize(
    "rows", [make_edge_case_documents(), [(1, None)], []], ids=["odd", "one", "none"]
)
def test_assigns_shard_to_every_edge_case_row(spark, rows):
    shards = group_by_shard(
        assign_shards(documents(spark, rows), ["lang", "n_chars"], shards=4)
    )
    actual = Counter(
        (row["doc_id"], row["size"])
        for shard_rows in shards.values()
        for row in shard_rows
    )
    assert actual == Counter(
        (doc_id, len((text or "").encode()) + 1) for doc_id, text in rows
    )
    assert set(shards) <= {0, 1, 2, 3}
