import collections
import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows
from weft.operators.routes import asof_latest, hop_distances, parse_route_edges
from weft.plans.routes import answer_asks, refresh_distances


def brute_distances(edges):
    adj = collections.defaultdict(set)
    for a, b in edges:
        adj[a].add(b)
    out = {}
    for s in list(adj):
        seen, frontier, d = {}, [s], 0
        while frontier:
            d += 1
            nxt = []
            for u in frontier:
                for v in adj.get(u, ()):
                    if v not in seen:
                        seen[v] = d
                        nxt.append(v)
            frontier = nxt
        out.update({(s, v): dd for v, dd in seen.items()})
    return out


def requests(spark, graphs):
    return spark.createDataFrame([(i, g) for i, g in enumerate(graphs)], "request_id bigint, graph string")


def test_cycle_distances(spark):
    got = hop_distances(parse_route_edges(requests(spark, ["A->B,B->C,C->A,C->D"])))
    table = {(r.source, r.destination): r.distance for r in got.collect()}
    assert len(table) == 12
    assert table[("A", "A")] == 3 and table[("A", "D")] == 3 and table[("C", "D")] == 1
    assert ("D", "A") not in table and ("D", "D") not in table


def test_parse_rules(spark):
    got = parse_route_edges(requests(spark, ["A -> B,,A->B->C,A->B,X,", None, "Q->Q,é->e"]))
    assert_same_rows(got, [(0, "A ", " B"), (0, "A", "B"), (2, "Q", "Q"), (2, "é", "e")])


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_breadth_first_search_matches_brute_force(spark, seed):
    rnd = random.Random(seed)
    graphs = []
    for _ in range(6):
        nodes = [f"n{i}" for i in range(rnd.randint(1, 9))]
        graphs.append(",".join(f"{rnd.choice(nodes)}->{rnd.choice(nodes)}" for _ in range(rnd.randint(1, 14))))
    got = hop_distances(parse_route_edges(requests(spark, graphs)))
    want = []
    for i, g in enumerate(graphs):
        edges = {tuple(s.split("->")[:2]) for s in g.split(",")}
        want += [(i, a, b, d) for (a, b), d in brute_distances(edges).items()]
    assert_same_rows(got, want)


def test_seeded_search_only_from_seeds(spark):
    edges = parse_route_edges(requests(spark, ["A->B,B->C,C->A"]))
    seeds = spark.createDataFrame([(0, "B")], "request_id bigint, source string")
    got = {(r.source, r.destination): r.distance for r in hop_distances(edges, seeds=seeds).collect()}
    assert got == {("B", "C"): 1, ("B", "A"): 2, ("B", "B"): 3}


T0 = dt.datetime(2026, 3, 1, 12, 0)


def test_refresh_keeps_latest_graph(spark):
    reqs = spark.createDataFrame([
        (1, 7, T0, "A->B"), (2, 7, T0 + dt.timedelta(days=2), "B->C"), (3, 7, T0 + dt.timedelta(days=2), "C->D"),
        (4, 7, T0 + dt.timedelta(days=3), None), (5, 8, T0, "")],
        "request_id bigint, channel_id bigint, received_at timestamp_ntz, graph string")
    assert_same_rows(refresh_distances(reqs), [(7, 3, "C", "D", 1)])


def test_lookup_uses_graph_current_at_ask_time(spark):
    reqs = spark.createDataFrame([
        (1, 7, T0, "A->B,B->C"), (2, 7, T0 + dt.timedelta(days=5), "A->C"), (3, 7, T0 + dt.timedelta(days=5), "C->A"),
        (4, 9, T0 + dt.timedelta(days=1), None)],
        "request_id bigint, channel_id bigint, received_at timestamp_ntz, graph string")
    # Asks made up for the test: a repeat delivery, an ask before any graph, unknown names and nulls.
    asks = spark.createDataFrame([
        (10, 7, T0 - dt.timedelta(hours=1), "A", "C"), (11, 7, T0, "A", "C"), (11, 7, T0, "A", "C"),
        (12, 7, T0 + dt.timedelta(days=3), "A", "C"), (13, 7, T0 + dt.timedelta(days=5), "C", "A"),
        (14, 7, T0 + dt.timedelta(days=9), "a", "C"), (15, 9, T0 + dt.timedelta(days=2), "A", None),
        (16, 7, T0 + dt.timedelta(days=6), None, "A")],
        "ask_id bigint, channel_id bigint, asked_at timestamp_ntz, source string, destination string")
    assert_same_rows(answer_asks(reqs, asks), [
        (10, 7, "A", "C", None, None), (11, 7, "A", "C", 1, 2), (12, 7, "A", "C", 1, 2),
        (13, 7, "C", "A", 3, 1), (14, 7, "a", "C", 3, None), (15, 9, "A", None, None, None),
        (16, 7, None, "A", 3, None)])


def test_asof_across_slices(spark):
    facts = spark.createDataFrame([(7, T0 + dt.timedelta(days=d), 100 + d) for d in (0, 3, 3)] +
                                  [(7, T0 + dt.timedelta(days=3), 99)],
                                  "channel_id bigint, received_at timestamp_ntz, request_id bigint")
    events = spark.createDataFrame([(1, 7, T0 + dt.timedelta(days=2)), (2, 7, T0 + dt.timedelta(days=3)),
                                    (3, 7, T0 + dt.timedelta(days=30)), (4, 8, T0)],
                                   "ask_id bigint, channel_id bigint, asked_at timestamp_ntz")
    got = asof_latest(events, facts, "channel_id", "asked_at", "received_at", "request_id", "ask_id")
    assert_same_rows(got, [(1, 100), (2, 103), (3, 103), (4, None)])


def test_route_plans_match_brute_force(spark, sf001):
    from weft.plans import routes
    raw = spark.read.parquet(f"{sf001}/route_requests.parquet").collect()
    want = []
    for r in raw:
        if r.graph is None:
            continue
        edges = {tuple(s.split("->")[:2]) for s in r.graph.split(",") if s and len(s.split("->")) >= 2}
        want += [(r.request_id, a, b, d) for (a, b), d in brute_distances(edges).items()]
    assert_same_rows(routes.route_request_distances(spark, sf001), want)


@pytest.mark.parametrize("size", [27, 65, 500])
def test_graph_string_search_matches_brute_force(spark, size):
    from weft.operators.routes import route_hop_distances
    rnd = random.Random(size)
    graphs = ["A->B,B->C,C->A,C->D", "", "x->x", "A -> B,,A->B->C"]
    for _ in range(6):
        nodes = [f"n{i}" for i in range(rnd.randint(1, 9))]
        graphs.append(",".join(f"{rnd.choice(nodes)}->{rnd.choice(nodes)}" for _ in range(rnd.randint(1, 14))))
    graphs.append(",".join(f"v{i}->v{i + 1}" for i in range(size - 1)))
    graphs.append(",".join(f"v{rnd.randrange(size)}->v{rnd.randrange(size)}" for _ in range(size)))
    reqs = spark.createDataFrame([(i, g) for i, g in enumerate(graphs)] + [(99, None)],
                                 "request_id bigint, graph string")
    want = []
    for i, g in enumerate(graphs):
        edges = {tuple(s.split("->")[:2]) for s in g.split(",") if s and len(s.split("->")) >= 2}
        want += [(i, a, b, d) for (a, b), d in brute_distances(edges).items()]
    assert_same_rows(route_hop_distances(reqs), want)
    seeds = spark.createDataFrame([(0, "C"), (4, "n1"), (5, None), (2, "x")], "request_id bigint, source string")
    wanted = {(0, "C"), (4, "n1"), (2, "x")}
    assert_same_rows(route_hop_distances(reqs, seeds=seeds),
                     [r for r in want if (r[0], r[1]) in wanted])


def test_asof_with_one_hot_moment(spark):
    # Most rows share one channel and one minute; the rest are spread out.
    rnd = random.Random(5)
    facts, events = [], []
    for i in range(3000):
        hot = i % 3 != 0
        channel = 7 if hot else rnd.randint(1, 20)
        moment = T0 + dt.timedelta(seconds=rnd.randint(0, 59) if hot else rnd.randint(0, 10 ** 6))
        (facts if i % 4 == 0 else events).append((i, channel, moment))
    fact_df = spark.createDataFrame(facts, "request_id bigint, channel_id bigint, received_at timestamp_ntz")
    event_df = spark.createDataFrame(events, "ask_id bigint, channel_id bigint, asked_at timestamp_ntz")
    got = asof_latest(event_df.repartition(8), fact_df.repartition(8), "channel_id", "asked_at", "received_at",
                      "request_id", "ask_id")
    want = []
    for ask, channel, at in events:
        cands = [(t, r) for r, c, t in facts if c == channel and t <= at]
        want.append((ask, max(cands)[1] if cands else None))
    assert_same_rows(got, want)


def test_validity_intervals_with_hot_group(spark):
    from weft.operators.routes import validity_intervals
    rnd = random.Random(9)
    # Made-up requests: one channel holds most rows, with repeated timestamps.
    rows = [(i, 7 if i % 3 else rnd.randint(1, 5), T0 + dt.timedelta(minutes=rnd.randint(0, 50)))
            for i in range(2000)]
    df = spark.createDataFrame(rows, "request_id bigint, channel_id bigint, received_at timestamp_ntz").repartition(8)
    got = validity_intervals(df, "channel_id", "received_at", "request_id")
    want = []
    for channel in {c for _, c, _ in rows}:
        mine = sorted((t, r) for r, c, t in rows if c == channel)
        for (t, r), nxt in zip(mine, mine[1:] + [None]):
            want.append((channel, r, t, nxt[0] if nxt else None))
    assert_same_rows(got, want)


def test_distance_history(spark, sf001):
    from weft.plans import routes
    hist = routes.route_distance_history(spark, sf001)
    current = hist.where(F.col("valid_to").isNull()).select("channel_id", "request_id", "source", "destination",
                                                            "distance")
    assert_same_rows(current, routes.route_distance_refresh(spark, sf001).collect())
    assert hist.where(F.col("valid_to") < F.col("valid_from")).count() == 0


def test_search_without_edges(spark):
    edges = spark.createDataFrame([], "request_id bigint, src string, dst string")
    assert hop_distances(edges).count() == 0
    seeds = spark.createDataFrame([(1, "A")], "request_id bigint, source string")
    assert hop_distances(edges, seeds=seeds).count() == 0
