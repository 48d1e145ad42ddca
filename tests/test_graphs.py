"""Graph jobs against brute-force answers on small graphs built here and on the sample tables."""

import heapq
import random
from collections import defaultdict

import numpy as np
import pytest

from cabflow.plans import graphs
from cabflow.plans.models import FACT_TRIPS_SQL, fact_from_tables
from tests.oracle import duck


def _nodes(spark, ids):
    return spark.createDataFrame([(i,) for i in ids], "id bigint")


def _links(spark, weighted):
    return spark.createDataFrame(weighted, "src bigint, dst bigint, w double")


def brute_pagerank(ids, weighted, d=0.85):
    idx = {z: i for i, z in enumerate(ids)}
    n = len(ids)
    w = np.zeros((n, n))
    for s, t, x in weighted:
        w[idx[s], idx[t]] += x
    out = w.sum(1)
    p = np.where(out[:, None] > 0, w / np.where(out > 0, out, 1)[:, None], 1.0 / n)
    r = np.linalg.solve(np.eye(n) - d * p.T, np.full(n, (1 - d) / n))
    return dict(zip(ids, r / r.sum()))


def brute_components(ids, pairs):
    parent = {z: z for z in ids}

    def find(a):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    for s, t in pairs:
        if s != t:
            parent[find(s)] = find(t)
    groups = defaultdict(list)
    for z in ids:
        groups[find(z)].append(z)
    return {z: (min(g), len(g)) for g in groups.values() for z in g}


# A small graph with a dangling node (5), a self-link (1), an isolated node (6)
# and a long chain (10..17) so label passing needs several rounds.
SMALL_IDS = [1, 2, 3, 4, 5, 6, 10, 11, 12, 13, 14, 15, 16, 17]
SMALL_LINKS = [
    (1, 1, 4.0),
    (1, 2, 1.0),
    (2, 3, 2.0),
    (3, 1, 1.0),
    (3, 5, 3.0),
    (4, 2, 1.0),
] + [(i, i + 1, 1.0) for i in range(17, 10, -1) if i + 1 <= 17] + [(17, 16, 1.0), (10, 11, 2.0)]


def test_pagerank_matches_linear_solve(spark):
    got = {r.zone_id: r.rank for r in graphs.pagerank(_nodes(spark, SMALL_IDS), _links(spark, SMALL_LINKS)).collect()}
    want = brute_pagerank(SMALL_IDS, SMALL_LINKS)
    assert set(got) == set(want)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-12)
    for z in want:
        assert got[z] == pytest.approx(want[z], rel=1e-9)


def test_components_match_union_find(spark):
    out = graphs.connected_components(_nodes(spark, SMALL_IDS), _links(spark, SMALL_LINKS)).collect()
    got = {r.zone_id: (r.component_id, r.component_size) for r in out}
    assert got == brute_components(SMALL_IDS, [(s, t) for s, t, _ in SMALL_LINKS])
    assert got[6] == (6, 1)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_zone_graph_jobs_on_tables(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    ids = [r.locationid for r in spark.read.parquet(f"{path}/taxi_zones.parquet").collect()]
    links = [(r.src, r.dst, r.w) for r in graphs.flow_links(fact_from_tables(spark, path)).collect()]

    ranks = {r.zone_id: r.rank for r in graphs.zone_flow_pagerank(spark, path).collect()}
    want = brute_pagerank(ids, links)
    assert len(ranks) == len(ids) == 265
    for z in ids:
        assert ranks[z] == pytest.approx(want[z], rel=1e-9)

    comps = graphs.zone_connected_components(spark, path).collect()
    assert {r.zone_id: (r.component_id, r.component_size) for r in comps} == brute_components(
        ids, [(s, t) for s, t, _ in links]
    )


def test_too_few_rounds_fail(spark):
    nodes, links = _nodes(spark, SMALL_IDS), _links(spark, SMALL_LINKS)
    with pytest.raises(RuntimeError, match="settle"):
        graphs.pagerank(nodes, links, max_rounds=2)
    with pytest.raises(RuntimeError, match="settle"):
        graphs.connected_components(nodes, links, max_rounds=1)


def _dijkstra(links: dict) -> dict:
    """Quickest (time, links) from every node to every other."""
    out = {}
    for start in {a for a, _ in links}:
        waiting, done = [(0, 0, start)], {}
        while waiting:
            time, steps, at = heapq.heappop(waiting)
            if at not in done:
                done[at] = (time, steps)
                for (a, b), more in links.items():
                    if a == at:
                        heapq.heappush(waiting, (time + more, steps + 1, b))
        out |= {(start, end): best for end, best in done.items() if end != start}
    return out


def test_shortest_routes_equal_dijkstra(spark):
    """A long chain, parts that no route joins, and ties between routes of different length."""
    rng = random.Random(5)
    links = {(i, i + 1): 1.0 for i in range(20)} | {(100, 101): 3.5}
    links |= {(a, b): float(rng.randrange(1, 9)) for a, b in (rng.sample(range(30, 60), 2) for _ in range(90))}
    df = spark.createDataFrame([(a, b, t) for (a, b), t in links.items()], "src bigint, dst bigint, time double")
    got = {(r.src, r.dst): (r.time, r.links) for r in graphs.shortest_routes(df).collect()}
    assert got == _dijkstra(links)
    with pytest.raises(RuntimeError, match="settle"):
        graphs.shortest_routes(df, max_rounds=3)


def test_zone_route_times(spark, small):
    trips = duck(small).execute(f"""
        SELECT pickup_zone_id, dropoff_zone_id, median(epoch(dropoff_datetime) - epoch(pickup_datetime))
        FROM ({FACT_TRIPS_SQL}) f WHERE dropoff_datetime > pickup_datetime AND pickup_zone_id <> dropoff_zone_id
        GROUP BY ALL HAVING count(*) >= 5
    """).fetchall()
    links = {(a, b): t for a, b, t in trips}
    got = graphs.run_zone_route_times(spark, small).collect()
    assert {(r.pickup_zone_id, r.dropoff_zone_id): (r.seconds, r.links) for r in got} == _dijkstra(links)
    assert {(r.pickup_zone_id, r.dropoff_zone_id): r.direct_seconds for r in got if r.direct_seconds} == links
