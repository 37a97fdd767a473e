"""Vector groups and nearest neighbours against comparisons of all pairs."""

import numpy as np
import pytest

from changefeed.llm import neighbours, vector_groups
from changefeed.llm.neighbours import nearest_neighbours
from changefeed.llm.staging import staged
from changefeed.llm.vector_groups import near_groups
from tests.conftest import data_dir

SCHEMA = "vec_id long, embedding array<double>, row string, component long"


def vectors(seed=0, n=700):
    """Made-up clusters and chains of vectors, copies, and odd rows."""
    r = np.random.default_rng(seed)
    x = r.normal(size=(n, 24))
    for i in range(1, n):
        if i % 3:
            x[i] = x[i - 1] + r.normal(size=24) * 0.25
    x[50:90] = x[50] + r.normal(size=(40, 24)) * 0.1
    x[100:110] = x[100]
    rows = [(int(i), v.tolist(), "r", 1) for i, v in zip(r.permutation(n), x)]
    bad = [None, [0.0] * 24, [None] + [1.0] * 23, [float("nan")] + [1.0] * 23, [float("inf")] * 24, [], [1.0, 2.0]]
    bad += [[*v, 1.0] for v in x[:30, :8].tolist() * 2]  # vectors of another length link with each other only
    return rows + [(n + i, v, None, None) for i, v in enumerate(bad)]


def cosines(rows):
    """Ids of the usable vectors and all their cosines, -2 between different lengths."""
    good = [(i, np.array(v)) for i, v, *_ in rows if v and all(c is not None and np.isfinite(c) for c in v) and any(v)]
    padded = np.array([np.pad(v / np.linalg.norm(v), (0, 24 - len(v))) for _, v in good])
    lengths = np.array([len(v) for _, v in good])
    return np.array([i for i, _ in good]), np.where(lengths[:, None] == lengths, padded @ padded.T, -2)


@pytest.mark.parametrize("block", [4096, 100])
def test_groups_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(vector_groups, "BLOCK_ROWS", block)
    monkeypatch.setattr(vector_groups, "_LEAF", 32)
    rows = vectors()
    ids, near = cosines(rows)
    near = near >= 0.9
    group = {i: i for i, *_ in rows}
    for _ in range(len(ids)):
        new = {i: min(group[j] for j in ids[near[k]]) for k, i in enumerate(ids)}
        if all(group[i] == g for i, g in new.items()):
            break
        group |= new
    links = dict(zip(ids, near.sum(axis=1) - 1))
    want = sorted((i, int(links.get(i, 0)), int(group[i]), bool(group[i] == i)) for i, *_ in rows)
    assert sorted(map(tuple, near_groups(spark, spark.createDataFrame(rows, SCHEMA).repartition(3)).collect())) == want


def test_blocks_meet_once_and_without_a_shuffle(spark):
    """Made-up blocks on a line, one apart; the last has vectors of another length."""
    rows = [(i, 2 if i < 9 else 3, [float(i)], [i + 0.5], b"", b"") for i in range(10)]
    blocks = staged(spark, spark.createDataFrame(rows, "block long, dims int, low array<double>, high array<double>, rows binary, vectors binary"), "test-blocks")
    pairs = vector_groups.block_pairs(blocks, 0.6)
    assert sorted(tuple(sorted((r["a"], r["b"]))) for r in pairs.collect()) == sorted([(i, i) for i in range(10)] + [(i, i + 1) for i in range(8)])
    assert "Exchange" not in pairs._jdf.queryExecution().executedPlan().toString()


def test_small_search_is_exact(spark):
    rows = vectors()
    ids, near = cosines(rows)
    got = nearest_neighbours(spark, spark.createDataFrame(rows, SCHEMA).repartition(3), "vec_id % 50 = 0").collect()
    want = {}
    for k in np.flatnonzero(ids % 50 == 0):
        order = sorted((-round(c, 12), i) for i, c in zip(ids, near[k]) if i != ids[k] and c > -2)[:5]
        want[ids[k]] = [i for _, i in order]
    assert {q: [r["vec_id"] for r in sorted(got, key=lambda r: r["rank"]) if r["query_id"] == q] for q in want} == want


@pytest.mark.parametrize("least_met", [neighbours.LEAST_MET, 0])
def test_recall_of_the_index(spark, monkeypatch, least_met):
    monkeypatch.setattr(neighbours, "LEAST_MET", least_met)  # at 0 the index answers alone
    table = spark.read.parquet(data_dir("sf0.1") + "/embeddings.parquet")
    data = table.toPandas()
    x = np.stack(data["embedding"]).astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    ids = data["vec_id"].to_numpy()
    got = {(r["query_id"], r["vec_id"]) for r in nearest_neighbours(spark, table, "vec_id % 50 = 0").collect()}
    want = set()
    for k in np.flatnonzero(ids % 50 == 0):
        scores = x @ x[k]
        scores[k] = -2
        want |= {(ids[k], ids[j]) for j in np.argsort(-scores, kind="stable")[:5]}
    assert len(got & want) >= 0.9 * len(want)


def test_remote_queries_get_all_their_rows(spark):
    """A made-up dense cluster, and queries so far from it that their buckets hold none of its rows."""
    r = np.random.default_rng(6)
    x = np.eye(16)[0] + r.normal(size=(2500, 16)) * 0.01
    x[:150:50] = -x[:150:50]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = nearest_neighbours(spark, table, "vec_id < 150 and vec_id % 50 = 0", probes=1).collect()
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    want = {(q, rank, int(j)) for q in (0, 50, 100) for rank, j in enumerate([j for j in np.argsort(-(x @ x[q]), kind="stable") if j != q][:5], 1)}
    assert {(r["query_id"], r["rank"], r["vec_id"]) for r in got} == want


def test_groups_hold_bounded_blocks(spark, monkeypatch):
    """A made-up dense cluster in which every row is a query."""
    nearest = neighbours._nearest

    def bounded(count):
        def run(queries, rows):
            assert len(queries) <= 200 and len(rows) <= 800
            return nearest(count)(queries, rows)
        return run

    monkeypatch.setattr(neighbours, "BUCKET_ROWS", 100)
    monkeypatch.setattr(neighbours, "LEAST_MET", 0)
    monkeypatch.setattr(neighbours, "_nearest", bounded)
    x = np.eye(8)[0] + np.random.default_rng(7).normal(size=(600, 8)) * 1e-3
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = nearest_neighbours(spark, table, "true", probes=2).collect()
    assert len({(r["query_id"], r["rank"]) for r in got}) == len(got) == 5 * len(x)


def test_empty_and_tiny_tables(spark):
    for rows in ([], [(1, None)], [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (7, [0.0, 1.0])]):
        table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
        assert near_groups(spark, table).count() == len(rows)
        assert nearest_neighbours(spark, table, "vec_id % 50 = 0").count() == (4 if len(rows) == 3 else 0)
