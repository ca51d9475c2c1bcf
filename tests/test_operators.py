"""Tests comparing generic operators with brute force, using groups that span many partitions."""

import random
from collections import Counter
from itertools import combinations
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from aeromart.operators import sizing
from aeromart.operators.asof import asof_join
from aeromart.operators.components import connected_components
from aeromart.operators.cooccurrence import count_cooccurrences
from aeromart.operators.intervals import daily_peak_concurrency
from aeromart.operators.ordered import (
    running_max,
    nearest,
    with_row_number,
    sort_within_groups,
    total,
)
from aeromart.operators.pagerank import pagerank
from aeromart.operators.paths import shortest_path_costs
from aeromart.storage.scratch import (
    materialize_partitions,
    get_shared_folder,
    get_max_shuffle_partitions,
)
from tests.support import (
    at,
    create_df,
    sort_rows,
    collect_sorted,
    find_connected_components,
    compute_exact_pagerank,
)


def test_each_shuffle_partition_has_a_unique_marker(large):
    max_partitions = get_max_shuffle_partitions(large)
    assert max_partitions > int(large.conf.get("spark.sql.shuffle.partitions"))
    marked_df = materialize_partitions(
        large.range(1000).repartitionByRange("id"), "ranges", "marker"
    )
    markers = [marker for _, marker in sorted(collect_sorted(marked_df))]
    assert markers == sorted(markers) and len(set(markers)) == max_partitions
    with pytest.raises(Exception, match=f"more than {max_partitions} partitions"):
        materialize_partitions(
            large.range(0, 1000, 1, max_partitions + 1), "ranges", "marker"
        )


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates(large, keys):
    choose = random.Random(1).choice
    rows = [
        (
            choose(["hot", "hot", "hot", None, "a", "z"]),
            time,
            choose([None] * 30 + [-5, 0, time]),
        )
        for time in random.Random(2).sample(range(1000), 400)
    ]
    value = F.col("value")
    ordered = sort_within_groups(
        create_df(large, rows, "key string, time long, value long"), keys, ["time"]
    )
    result = ordered.with_running(
        sum=total(value),
        max=running_max(value),
        last=nearest(value),
        next=nearest(value, ahead=True),
    )

    def build_expected_row(key, time, row_value):
        group = sorted(
            (t, v) for k, t, v in rows if v is not None and (k == key or not keys)
        )
        preceding = [v for t, v in group if t < time]
        following = [v for t, v in group if t > time]
        neighbours = (preceding or [None])[-1], (following or [None])[0]
        return (
            key,
            time,
            row_value,
            sum(preceding),
            max(preceding, default=None),
            *neighbours,
        )

    assert collect_sorted(result.rows) == sort_rows(
        build_expected_row(*row) for row in rows
    )


def test_hot_key_with_identical_rows_is_spread_across_partitions(large):
    duplicates_df = large.range(0, 8000, 1, 16).select(
        F.lit("hot").alias("key"), F.lit(0).alias("time")
    )
    counts_df = (
        sort_within_groups(duplicates_df, ["key"], ["time"])
        .with_running(n=total(F.lit(1)))
        .rows
    )
    rows = collect_sorted(counts_df.select("n", F.spark_partition_id()))
    assert sorted(n for n, _ in rows) == list(range(8000))
    assert max(Counter(partition_id for _, partition_id in rows).values()) <= 2000


def test_range_partition_size_stays_bounded_as_input_grows(spark, monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 200)
    for num_rows in (2000, 6000):
        df = spark.range(num_rows).select(
            F.lit("hot").alias("key"), F.col("id").alias("time")
        )
        counts_df = (
            sort_within_groups(df, ["key"], ["time"])
            .with_running(n=total(F.lit(1)))
            .rows
        )
        rows = collect_sorted(counts_df.select("time", "n", F.spark_partition_id()))
        assert sorted(row[:2] for row in rows) == [(n, n) for n in range(num_rows)]
        assert max(Counter(partition_id for *_, partition_id in rows).values()) <= 400


def test_sorted_rows_are_not_shuffled_again(large):
    df = large.range(1000).select(
        (F.col("id") % 7).alias("key"), F.col("id").alias("time")
    )
    counts_df = (
        sort_within_groups(df, ["key"], ["time"]).with_running(n=total(F.lit(1))).rows
    )
    plan = counts_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan[: plan.index("BroadcastExchange")]
    assert not [
        table
        for table in large.catalog.listTables()
        if table.name.startswith("ordered")
    ]


def test_iterative_operators_clean_up_intermediate_files(spark):
    shared_dir = Path(urlparse(get_shared_folder(spark)).path)
    chain_df = create_df(
        spark,
        [(n, n + 1, 1) for n in range(6)],
        "source long, target long, weight long",
    )
    start_df = create_df(spark, [(0, 0)], "node long, cost long")

    def extend_paths(frontier_df):
        return frontier_df.selectExpr("target AS node", "cost + weight AS cost")

    for run_operator in (
        lambda: shortest_path_costs(
            start_df, chain_df, extend_paths, prune=lambda edges, _: edges
        ),
        lambda: connected_components(chain_df.toDF("a", "b", "weight")),
        lambda: pagerank(chain_df),
    ):
        dirs_before = set(shared_dir.iterdir())
        result_dirs = {
            Path(urlparse(uri).path).parent for uri in run_operator().inputFiles()
        }
        assert set(shared_dir.iterdir()) - dirs_before == result_dirs


def test_with_row_number(large):
    numbered_df = with_row_number(large.range(500), [F.desc("id")], "n")
    assert collect_sorted(numbered_df) == sort_rows((499 - n, n) for n in range(500))


@pytest.mark.parametrize("forward", [False, True])
@pytest.mark.parametrize("same_instant", [False, True])
def test_asof_join(large, forward, same_instant):
    rng = random.Random(3)

    def generate_rows(num_rows):
        return [
            (rng.choice([1, 1, 1, 2, None]), rng.randrange(30), n)
            for n in range(num_rows)
        ]

    left = generate_rows(150) * 2
    right = generate_rows(50)
    joined_df = asof_join(
        create_df(large, left, "key long, time long, n long"),
        create_df(large, right, "key long, time long, n long"),
        keys=["key"],
        time="time",
        prefer=F.col("n"),
        forward=forward,
        same_instant=same_instant,
    )

    def find_match(key, time):
        gaps = [
            ((t - time if forward else time - t), -n)
            for k, t, n in right
            if key and k == key
        ]
        candidates = [gap for gap in gaps if gap[0] >= (0 if same_instant else 1)]
        return -min(candidates)[1] if candidates else None

    expected = sort_rows((key, time, n, find_match(key, time)) for key, time, n in left)
    assert collect_sorted(joined_df.select("key", "time", "n", "match.n")) == expected


def test_daily_peak_concurrency_with_multi_day_intervals(spark):
    intervals = [
        ("01 22:00", "04 00:00"),
        ("02 10:00", "02 11:00"),
        ("02 11:00", "02 12:00"),
    ]
    rows = [(at(f"2021-03-{start}"), at(f"2021-03-{end}")) for start, end in intervals]
    peaks = daily_peak_concurrency(
        create_df(spark, rows, "a timestamp_ntz, b timestamp_ntz"), "a", "b"
    )
    assert collect_sorted(peaks.drop("day")) == [
        (1, at("2021-03-01 22:00")),
        (1, at("2021-03-03 00:00")),
        (2, at("2021-03-02 10:00")),
    ]


def test_connected_components_with_chain_star_and_random_edges(spark):
    rng = random.Random(4)
    edges = [(n, n + 1) for n in range(1500)] + [(5000, n) for n in range(5001, 6000)]
    edges += [
        (rng.randrange(7000, 7600), rng.randrange(7000, 7600)) for _ in range(280)
    ]
    edges += [(9000, 9000), (-(2**63), 2**63 - 1), (2**63 - 1, -(2**63))]
    roots = find_connected_components(edges)
    sizes = Counter(roots.values())
    components = connected_components(create_df(spark, edges, "a long, b long"))
    assert collect_sorted(components) == sort_rows(
        (n, root, sizes[root]) for n, root in roots.items()
    )


def test_pagerank_with_cycles_dangling_nodes_and_disconnected_components(spark):
    edges = [(n, (n + 1) % 7, 1) for n in range(7)] + [(n, 0, 2) for n in range(10, 60)]
    edges += [(n, n + 1, 1) for n in range(100, 130)]
    edges += [(200, 201, 9), (201, 200, 1), (200, 202, 1)]
    edges += [(300, 301, 1), (301, 300, 1), (300, 302, 5), (302, 300, 1)]
    scores = dict(
        collect_sorted(
            pagerank(create_df(spark, edges, "source long, target long, weight long"))
        )
    )
    assert scores == pytest.approx(compute_exact_pagerank(edges), rel=1e-3)
    assert sum(scores.values()) == pytest.approx(1)


def test_shortest_path_prefers_lower_cost_over_fewer_hops(spark):
    edges = [(n, n + 1, 1) for n in range(9)] + [(0, 9, 100), (9, 0, 1), (20, 0, 1)]
    costs_df = shortest_path_costs(
        create_df(spark, [(0, 0)], "node long, cost long"),
        create_df(spark, edges, "source long, target long, length long"),
        lambda frontier_df: frontier_df.select(
            "target", F.col("cost") + F.col("length")
        ).toDF("node", "cost"),
    )
    assert collect_sorted(costs_df) == [(n, n) for n in range(10)]


@pytest.mark.parametrize("tile", [7, 4096])
def test_count_cooccurrences(large, tile):
    rng = random.Random(5)
    baskets = [range(30)] + [
        rng.sample(range(30), rng.randrange(6)) for _ in range(200)
    ]
    owner_items = [
        (owner, item) for owner, basket in enumerate(baskets) for item in basket
    ]
    pair_counts = Counter(
        pair for items in baskets for pair in combinations(sorted(items), 2)
    )
    counts_df = count_cooccurrences(
        create_df(large, owner_items, "owner long, item long"), 30, tile
    )
    assert collect_sorted(counts_df) == sort_rows(
        (*pair, count) for pair, count in pair_counts.items()
    )
