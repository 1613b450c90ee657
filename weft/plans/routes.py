"""Route-graph jobs over ``route_requests`` and ``distance_asks``.

A request sets a channel's whole route graph; an ask wants the hop distance between two
names in the graph its channel had at the time. Distances are fewest directed hops of at
least one edge, so a name's distance to itself is its shortest cycle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.operators import routes as rt
from weft.session import scratch_path
from weft.sources.tables import read_table, replace_table


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "route_requests").select("request_id", "channel_id", "received_at", "graph")


def _asks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "distance_asks").select(
        "ask_id", "channel_id", "asked_at", "source", "destination")


def route_edge_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """``request_id, src, dst``: distinct directed edges of every request's graph."""
    return rt.parse_route_edges(_requests(spark, data_dir))


def route_request_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """``request_id, source, destination, distance`` for every reachable ordered pair of each graph."""
    return rt.route_hop_distances(_requests(spark, data_dir))


def latest_graphs(requests: DataFrame) -> DataFrame:
    """``channel_id, request_id``: each channel's latest non-null graph (received_at, then request_id)."""
    present = requests.where(F.col("graph").isNotNull())
    return rt.latest_per_group(present, "channel_id", ["received_at", "request_id"], "request_id")


def refresh_distances(requests: DataFrame) -> DataFrame:
    """``channel_id, request_id, source, destination, distance`` of each channel's latest graph."""
    latest = latest_graphs(requests)
    current = requests.join(latest, ["channel_id", "request_id"], "left_semi")
    distances = rt.route_hop_distances(current)
    return latest.join(distances, "request_id").select(
        "channel_id", "request_id", "source", "destination", "distance")


def route_distance_refresh(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """The stored distance table after all requests: a new version replaces the table as a whole."""
    table = table_dir or scratch_path(spark, "route_distances")
    return spark.read.parquet(replace_table(refresh_distances(_requests(spark, data_dir)), table))


def answer_asks(requests: DataFrame, asks: DataFrame) -> DataFrame:
    """``ask_id, channel_id, source, destination, request_id, distance`` per distinct ask.

    The graph of an ask is its channel's latest non-null graph received at or before the
    ask. The search starts only from the asked sources of the graphs that are asked about.
    """
    unique = asks.dropDuplicates(["ask_id"])
    present = requests.where(F.col("graph").isNotNull())
    chosen = rt.asof_latest(unique, present.select("channel_id", "received_at", "request_id"), "channel_id",
                            "asked_at", "received_at", "request_id", "ask_id")
    resolved = unique.join(chosen, "ask_id")
    seeds = resolved.where(F.col("request_id").isNotNull() & F.col("source").isNotNull()).select(
        "request_id", "source").distinct()
    graphs = present.join(seeds.select("request_id").distinct(), "request_id", "left_semi")
    distances = rt.route_hop_distances(graphs, seeds=seeds)
    answered = resolved.join(distances, ["request_id", "source", "destination"], "left")
    return answered.select("ask_id", "channel_id", "source", "destination", "request_id", "distance")


def route_distance_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer each distinct ask with the distance in its channel's graph at ask time."""
    return answer_asks(_requests(spark, data_dir), _asks(spark, data_dir))


def route_distance_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """``channel_id, request_id, valid_from, valid_to, source, destination, distance``.

    Every distance a channel's stored table has held, with the interval during which its
    graph was the channel's latest: from the request's received_at until the next non-null
    graph of the channel (null while it is still current).
    """
    requests = _requests(spark, data_dir).where(F.col("graph").isNotNull())
    intervals = rt.validity_intervals(requests, "channel_id", "received_at", "request_id")
    distances = rt.route_hop_distances(requests)
    return intervals.join(distances, "request_id").select(
        "channel_id", "request_id", "valid_from", "valid_to", "source", "destination", "distance")
