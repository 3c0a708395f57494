import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import to_multiset, table
from tillhouse.llm.kd_tree import NO_SCORE, Search
from tillhouse.llm.vector_search import quantize, top_k

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_top_k(rows, k):
    vectors = [(n, [math.floor(256 * x) for x in vector]) for n, vector in rows]
    for query_id, query in (row for row in vectors if row[0] % 5 == 0):
        scored = [
            (-sum(a * b for a, b in zip(query, v)), n)
            for n, v in vectors
            if n != query_id
        ]
        for rank, (score, vec_id) in enumerate(sorted(scored)[:k], 1):
            yield query_id, rank, vec_id, -score


def collect_top_k(spark, rows, **options):
    vectors_df = quantize(table(spark, rows, EMBEDDING_SCHEMA), 256)
    return to_multiset(top_k(vectors_df, F.col("vec_id") % 5 == 0, 4, **options))


@pytest.mark.parametrize("shard_rows, block_rows", [(60, 40), (300, 15)])
def test_top_k_matches_brute_force_with_ties_and_edge_cases(
    spark, shard_rows, block_rows
):
    rows = list(enumerate(np.random.default_rng(0).normal(size=(300, 6)).tolist(), -20))
    rows += [(1000 - n, [2.0] * 6) for n in range(150)] + [rows[20], rows[21]]
    rows += [(2000, [0.0] * 6), (2005, []), (2010, [1.0, -3.0]), (2015, [0.1] * 9)]
    rows += [(2020, [0.0] * 8 + [1e6 + 0.01]), (2021, [0.0] * 8 + [1e6 + 0.02])]
    invalid_vectors = [None, [1.0, None], [math.nan], [math.inf], [-math.inf], [1e300]]
    invalid_rows = [(3000, vector) for vector in invalid_vectors] + [(None, [9.0] * 6)]
    actual = collect_top_k(
        spark, rows + invalid_rows, shard_rows=shard_rows, block_rows=block_rows
    )
    assert actual == Counter(brute_force_top_k(rows, 4))


@pytest.mark.parametrize("rows", [[], [(0, [1.0]), (1, [-1.0])]])
def test_returns_all_candidates_when_fewer_than_k(spark, rows):
    assert collect_top_k(spark, rows) == Counter(brute_force_top_k(rows, 4))


def test_bounding_boxes_and_known_kth_score_prune_kd_tree():
    points = np.random.default_rng(1).integers(-1000, 1000, size=(20_000, 3))
    ids, queries = np.arange(len(points)), points[:1]
    baseline = Search(ids[:1], queries, np.array([NO_SCORE]), 5).run(
        ids, points, leaf_rows=32
    )
    assert (
        baseline.scores[0].tolist() == sorted(points[1:] @ queries[0], reverse=True)[:5]
    )
    assert baseline.products < len(points) / 20
    fully_pruned = Search(ids[:1], queries, baseline.scores[:, 0] * 2, 5).run(
        ids, points, leaf_rows=32
    )
    assert fully_pruned.products == 0 and (fully_pruned.scores == NO_SCORE).all()
