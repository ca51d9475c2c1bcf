"""Test hard negative mining against a brute-force search using arbitrary-precision integers."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from aeromart.llm import bit_planes
from aeromart.llm.negatives import MiningConfig, mine_hard_negatives
from tests.llm.corpus import read_sample_rows
from tests.support import create_df, sort_rows, collect_sorted

SCHEMA = "vec_id long, embedding array<double>, label int"
EVERY_FIFTH_FILTER = "vec_id % 5 = 0"


def mine_negatives_brute_force(
    rows: list[tuple], anchor_step: int, config: MiningConfig = MiningConfig()
) -> list[tuple]:
    valid_rows = {}
    for vec_id, vector, label in rows:
        if None not in (vec_id, vector, label) and None not in vector:
            if all(map(math.isfinite, vector)):
                row = (label, [math.floor(config.scale * x) for x in vector])
                valid_rows[vec_id] = min(row, valid_rows.get(vec_id, row))

    triplets = []
    for anchor in (vec_id for vec_id in valid_rows if vec_id % anchor_step == 0):
        label, vector = valid_rows[anchor]
        ranking = sorted(
            (
                -sum(x * y for x, y in zip(vector, other_vector)),
                vec_id,
                other_label == label,
            )
            for vec_id, (other_label, other_vector) in valid_rows.items()
            if vec_id != anchor
        )
        positives = [
            (vec_id, -negated_score)
            for negated_score, vec_id, same_label in ranking
            if same_label
        ]
        negatives = [
            (vec_id, -negated_score)
            for negated_score, vec_id, same_label in ranking
            if not same_label
        ]
        for positive, positive_score in positives[: config.positives]:
            low, high = (
                config.low_percent * positive_score,
                config.high_percent * positive_score,
            )
            hard_negatives = [
                (vec_id, score)
                for vec_id, score in negatives
                if low <= 100 * score <= high
            ]
            for rank, (negative, score) in enumerate(
                hard_negatives[: config.negatives], 1
            ):
                triplets.append(
                    (anchor, positive, rank, negative, positive_score, score)
                )
    return sort_rows(triplets)


def generate_random_rows(count: int, dimensions: int, stddev: float) -> list[tuple]:
    """Generate skewed embedding rows: a third share one vector, and most share one label."""
    rng = random.Random(count)
    vectors = [
        [rng.gauss(stddev / 4, stddev) for _ in range(dimensions)] for _ in range(count)
    ]
    labels = rng.choices([0, 1, -7, 2**31 - 1], [6, 2, 1, 1], k=count)
    return [(n - 20, vectors[n if n % 3 else 0], labels[n]) for n in range(count)]


@pytest.mark.parametrize("planes, kind", [(1, np.int32), (9, np.int32), (29, np.int64)])
def test_lookup_table_scores_match_matrix_product(planes, kind):
    limit = 1 << planes - 1
    matrix = np.random.default_rng(planes).integers(-limit, limit, (1500, 24))
    matrix[0], matrix[1] = -limit, limit - 1
    lookup_tables = bit_planes.subset_sums(matrix[:50], kind)
    scores = bit_planes.inner_products(
        lookup_tables, bit_planes.pack_planes(matrix, planes)
    )
    assert (scores == matrix[:50] @ matrix.T).all()


def test_matches_brute_force_on_sample_data(spark, sample):
    rows = read_sample_rows(sample, "embeddings", "vec_id", "embedding", "label")
    embeddings_df = spark.read.parquet(f"{sample}/embeddings.parquet")
    assert collect_sorted(
        mine_hard_negatives(embeddings_df, F.expr(EVERY_FIFTH_FILTER))
    ) == mine_negatives_brute_force(rows, 5)


@pytest.mark.parametrize(
    "spread, mining",
    [
        (0.01, MiningConfig()),
        (1e5, MiningConfig(positives=2, negatives=9, low_percent=33, high_percent=120)),
    ],
)
def test_handles_many_tiles_ties_and_large_scores(large, spread, mining):
    rows = generate_random_rows(400, 11, spread)
    result_df = mine_hard_negatives(
        create_df(large, rows, SCHEMA), F.expr(EVERY_FIFTH_FILTER), mining, 4000
    )
    assert (
        collect_sorted(result_df) == mine_negatives_brute_force(rows, 5, mining) != []
    )


def test_handles_edge_case_rows(spark):
    rows = [
        *generate_random_rows(60, 3, 1),
        *[(100, [1.0, 2.0], 1)] * 2,
        (100, [0.5], 1),
        (None, [1.0], 0),
        (105, None, 0),
        (110, [1.0], None),
        *[
            (115 + 5 * n, [1.0, x], 0)
            for n, x in enumerate([None, math.nan, -math.inf])
        ],
        (200, [], 0),
        (205, [0.3] * 5000, 1),
        (210, [1.0], 99),
    ]
    extra_columns = {
        name: F.lit("extra")
        for name in ("vector", "is_anchor", "row", "score", "planes")
    }
    embeddings_df = create_df(spark, rows, SCHEMA).withColumns(extra_columns)
    assert collect_sorted(
        mine_hard_negatives(embeddings_df, F.expr(EVERY_FIFTH_FILTER))
    ) == mine_negatives_brute_force(rows, 5)


@pytest.mark.parametrize("rows", [[], [(1, [1.0], 0), (2, [1.0], 1)]])
def test_returns_empty_result_without_anchors(spark, rows):
    result_df = mine_hard_negatives(
        create_df(spark, rows, SCHEMA), F.expr(EVERY_FIFTH_FILTER)
    )
    assert result_df.count() == 0 and dict(result_df.dtypes)["rank"] == "int"


def test_raises_when_scores_overflow_int64(spark):
    with pytest.raises(OverflowError):
        mine_hard_negatives(
            create_df(spark, [(0, [1e30], 0), (1, [1.0], 0)], SCHEMA), F.lit(True)
        )
