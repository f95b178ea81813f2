"""Graph jobs: reference SQL where it exists, brute-force checks of components and PageRank."""

import os

import numpy as np
import pytest

from aerotrace.plans import network as jobs
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import data_root, register_views


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (jobs.airport_route_degree, jobs.AIRPORT_ROUTE_DEGREE_SQL),
    (jobs.airport_reachability_hops, jobs.AIRPORT_REACHABILITY_HOPS_SQL),
    (jobs.route_network_components, jobs.ROUTE_NETWORK_COMPONENTS_SQL),
], ids=["degree", "hops", "components"])
def test_job_matches_sql(spark, duck, folder, job, sql):
    path = os.path.join(data_root(), folder)
    register_views(duck, path)
    df = job(spark, path)
    assert_same_rows(rows_of_spark(df, df.columns), rows_of_duck(duck, sql, df.columns))


def _graph(duck, path):
    register_views(duck, path)
    edges = duck.execute(
        "SELECT origin_id, destination_id, count(*) FROM flight_schedule WHERE origin_id IS NOT NULL "
        "AND destination_id IS NOT NULL AND origin_id <> destination_id GROUP BY 1, 2").fetchall()
    nodes = {r[0] for r in duck.execute("SELECT airport_id FROM airports").fetchall()}
    nodes |= {e[0] for e in edges} | {e[1] for e in edges}
    return sorted(nodes), edges


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_components_match_union_find(spark, duck, folder):
    path = os.path.join(data_root(), folder)
    nodes, edges = _graph(duck, path)
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b, _ in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for n in nodes:
        members.setdefault(find(n), []).append(n)
    expected = {n: (min(members[find(n)]), len(members[find(n)])) for n in nodes}
    got = {r.airport_id: (r.component_id, r.component_size) for r in jobs.route_network_components(spark, path).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_pagerank_solves_the_linear_system(spark, duck, folder):
    path = os.path.join(data_root(), folder)
    nodes, edges = _graph(duck, path)
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    out = np.zeros(n)
    for a, b, w in edges:
        m[idx[b], idx[a]] += w
        out[idx[a]] += w
    for j in range(n):
        if out[j] > 0:
            m[:, j] /= out[j]
        else:
            m[:, j] = 1.0 / n
    g = 0.85 * m + 0.15 / n * np.ones((n, n))
    vals, vecs = np.linalg.eig(g)
    v = np.real(vecs[:, np.argmin(abs(vals - 1))])
    v = v / v.sum()
    got = {r.airport_id: r.rank for r in jobs.airport_pagerank(spark, path).collect()}
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1) < 1e-9
    for node, i in idx.items():
        assert abs(got[node] - v[i]) < 1e-10
