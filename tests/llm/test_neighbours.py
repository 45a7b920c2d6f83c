"""Nearest neighbours against brute force on made-up vectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from quotelake.llm.neighbours import buckets, hashes_per_table, nearest, probed

SCHEMA = "vec_id long, embedding array<float>"


def test_recall_and_exact_scores(spark):
    rng = np.random.default_rng(9)
    vectors = rng.normal(size=(3000, 24)).astype(np.float32)
    vectors[100:140] = vectors[0]  # equal vectors: ties go to the smaller id
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    rows += [(9000, None), (9100, [0.0] * 24), (9200, [float("nan")] * 24), (9300, [1.0, 2.0]), (None, [1.0] * 24)]
    found = nearest(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 100 == 0).collect()
    hits = 0
    exact = vectors.astype(float)
    for query in range(0, 3000, 100):
        away = np.sqrt(np.square(exact - exact[query]).sum(axis=1))
        away[query] = np.inf
        best = np.lexsort([np.arange(3000), away])[:10]
        mine = sorted((r["rank"], r.vec_id, r.score) for r in found if r.query_id == query)
        assert [r for r, _, _ in mine] == list(range(1, 11))
        assert all(abs(score - away[k]) < 1e-12 for _, k, score in mine)
        hits += len({k for _, k, _ in mine} & set(best.tolist()))
        if query == 0:
            assert [k for _, k, _ in mine] == list(range(100, 110))
    assert len({r.query_id for r in found}) == 30 and hits >= 270


def test_small_and_empty_tables(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [-1.0, 0.5])], SCHEMA)
    assert [(r["rank"], r.vec_id) for r in nearest(few, F.col("vec_id") == 0).orderBy("rank").collect()] == [(1, 1), (2, 2)]
    assert nearest(few.limit(0), F.col("vec_id") == 0).count() == 0


def test_more_vectors_mean_a_smaller_compared_share():
    rng = np.random.default_rng(4)
    # Made-up vectors: each query has ten relatives at a cosine of about 0.5.
    vectors = rng.normal(size=(4_000, 64))
    vectors[20:220] = np.repeat(vectors[:20], 10, axis=0) + 1.7 * rng.normal(size=(200, 64))
    shares = []
    for rows in (2_000, 20_000, 200_000):
        hashes = hashes_per_table(rows)
        hit = probed(vectors[:20], buckets(vectors, hashes), hashes)
        assert hit[np.repeat(np.arange(20), 10), np.arange(20, 220)].mean() >= 0.9
        shares.append(hit.mean())
    assert shares[0] < 0.35 and shares[1] < 0.75 * shares[0] and shares[2] < 0.75 * shares[1]


def test_a_query_far_from_all_others_still_has_neighbours(spark):
    rows = [(k, [1.0 + k / 1e6, 0.0, 0.0, 0.0]) for k in range(1, 40)] + [(0, [-1.0, 0.0, 0.0, 0.0]), (0, [-1.0, 0.0, 0.0, 0.0])]
    found = nearest(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0).orderBy("rank").collect()
    assert [r.vec_id for r in found] == list(range(1, 11))
