"""Route graphs given as ``A->B,B->C`` strings: edges, hop distances, latest graphs, as-of lookups."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weft.session import materialize, scratch_path

# Sources of one graph that a search task takes at a time.
SOURCES_AT_ONCE = 32


def parse_route_edges(requests: DataFrame, graph: str = "graph", key: str = "request_id") -> DataFrame:
    """``key, src, dst``: the distinct directed edges of each graph string.

    Segments split at ','; empty ones are skipped; a segment with at least two parts
    around '->' gives the edge from the first part to the second. Names stay exact.
    """
    segments = requests.where(F.col(graph).isNotNull()).select(
        key, F.explode(F.split(graph, ",", -1)).alias("seg"))
    parts = segments.where(F.col("seg") != "").select(key, F.split("seg", "->", -1).alias("p"))
    return (parts.where(F.size("p") >= 2)
            .select(key, F.col("p")[0].alias("src"), F.col("p")[1].alias("dst")).distinct())


def hop_distances(edges: DataFrame, key: str = "request_id", seeds: DataFrame | None = None,
                  max_hops: int | None = None) -> DataFrame:
    """``key, source, destination, distance``: fewest directed hops (at least one) per reachable pair.

    Breadth-first search from every source at once: round d joins the pairs first reached
    at distance d to the edges and keeps the pairs not reached before. The first round is
    the edges themselves, so a node's distance to itself is its shortest cycle. ``seeds``
    (``key, source``) limits the sources. The search stops when a round finds nothing new,
    or after ``max_hops`` rounds when given.

    Pairs found so far are appended to a table in the shared checkpoint folder, bucketed on
    (``key``, source, node) into as many buckets as shuffle partitions, so the anti join
    of each round shuffles only the new candidates and never the pairs already seen. Each
    round's frontier is checkpointed, and the edges, partitioned by the join key, stay
    cached for all rounds.
    """
    spark = edges.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = scratch_path(spark, "hops")
    table = f"weft_hops_{uuid.uuid4().hex}"
    cols = [key, "source", "node"]

    def keep(found: DataFrame) -> None:
        (found.write.mode("append").format("parquet").bucketBy(buckets, *cols).sortBy(*cols)
         .option("path", path).saveAsTable(table))
        spark.catalog.refreshTable(table)

    e = edges.select(key, "src", "dst").distinct()
    if seeds is not None:
        e = e.join(seeds.select(key).distinct(), key, "left_semi")
    e = e.repartition(key, "src").persist(StorageLevel.MEMORY_AND_DISK)
    if seeds is None:
        start = e.select(key, F.col("src").alias("source"), F.col("dst").alias("node"))
    else:
        wanted = seeds.select(key, F.col("source").alias("src")).where(F.col("src").isNotNull()).distinct()
        start = e.join(wanted, [key, "src"]).select(key, F.col("src").alias("source"), F.col("dst").alias("node"))
    frontier = materialize(start.distinct().withColumn("distance", F.lit(1)))
    keep(frontier)
    distance = 1
    while not frontier.isEmpty() and (max_hops is None or distance < max_hops):
        seen = spark.table(table).select(*cols)
        step = (frontier.alias("f").join(e.alias("e"), (F.col(f"f.{key}") == F.col(f"e.{key}"))
                                         & (F.col("f.node") == F.col("e.src")))
                .select(F.col(f"f.{key}").alias(key), "f.source", F.col("e.dst").alias("node")))
        distance += 1
        frontier = materialize(step.join(seen, cols, "left_anti").distinct()
                               .withColumn("distance", F.lit(distance)))
        keep(frontier)
    e.unpersist()
    found = spark.read.schema(frontier.schema).parquet(path)
    # The table is external: dropping it removes only its catalog entry, the files stay.
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    return found.select(key, "source", F.col("node").alias("destination"), F.col("distance").cast("int"))


def latest_per_group(rows: DataFrame, by: str, order: Sequence[str], pick: str) -> DataFrame:
    """``by, pick`` of the row with the greatest ``order`` tuple per ``by`` value."""
    return rows.groupBy(by).agg(F.max_by(F.col(pick), F.struct(*order)).alias(pick))


def asof_latest(events: DataFrame, facts: DataFrame, by: str, event_time: str, fact_time: str,
                fact_id: str, event_id: str) -> DataFrame:
    """``event_id, fact_id``: per event the fact of the same ``by`` with the greatest
    ``(fact_time, fact_id)`` such that ``fact_time <= event_time``; null when there is none.

    Facts and events form one timeline, range-partitioned and sorted by (``by``, time) and
    checkpointed, so every partition holds a balanced slice even when one group or one
    moment holds much of the data. Within a (partition, group) slice an ordered window
    carries the last fact forward to each event; the last fact of earlier partitions comes
    from a per-slice summary whose running value is taken over the few slices of a group.
    """
    timeline = facts.select(by, F.col(fact_time).alias("_ts"), F.lit(0).alias("_kind"),
                            F.col(fact_id).alias("_fact"), F.lit(None).cast("bigint").alias("_event")
                            ).unionByName(
        events.select(by, F.col(event_time).alias("_ts"), F.lit(1).alias("_kind"),
                      F.lit(None).cast("bigint").alias("_fact"), F.col(event_id).alias("_event")))
    ordered = materialize(timeline.orderBy(by, "_ts", "_kind", "_fact"))
    sliced = ordered.withColumn("_part", F.spark_partition_id())
    within = (Window.partitionBy("_part", by).orderBy("_ts", "_kind", "_fact")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    same_slice = (sliced.withColumn("_in_slice", F.last("_fact", ignorenulls=True).over(within))
                  .where(F.col("_kind") == 1).select(by, "_part", "_event", "_in_slice"))
    per_slice = sliced.groupBy(by, "_part").agg(
        F.max_by(F.col("_fact"), F.when(F.col("_kind") == 0, F.struct("_ts", "_fact"))).alias("_last"))
    earlier = Window.partitionBy(by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_slice.select(by, "_part", F.last("_last", ignorenulls=True).over(earlier).alias("_before"))
    resolved = same_slice.join(carried, [by, "_part"], "left")
    return resolved.select(F.col("_event").alias(event_id),
                           F.coalesce("_in_slice", "_before").alias(fact_id))


def validity_intervals(rows: DataFrame, by: str, time_col: str, id_col: str) -> DataFrame:
    """``by, id_col, valid_from, valid_to``: each row is current from its time until the next row
    of its group in (time, id) order; the last row of a group stays current (null ``valid_to``).

    Rows are range-sorted by (``by``, time, id) and checkpointed; ``lead`` runs per
    (partition, group) slice, and the last row of a slice takes the first time of the
    group's next slice, so a busy group is spread over balanced partitions.
    """
    ordered = materialize(rows.select(by, time_col, id_col).orderBy(by, time_col, id_col))
    sliced = ordered.withColumn("_part", F.spark_partition_id())
    within = Window.partitionBy("_part", by).orderBy(time_col, id_col)
    with_next = sliced.withColumn("_next", F.lead(time_col).over(within))
    firsts = sliced.groupBy("_part", by).agg(F.min(time_col).alias("_first"))
    following = firsts.select("_part", by, F.lead("_first").over(Window.partitionBy(by).orderBy("_part"))
                              .alias("_following"))
    joined = with_next.join(following, ["_part", by], "left")
    return joined.select(by, id_col, F.col(time_col).alias("valid_from"),
                         F.coalesce("_next", "_following").alias("valid_to"))


def fewest_hops(edges: list[str], sources: list[str]) -> Iterator[tuple[str, str, int]]:
    """``(source, node, distance)`` of every node that a source reaches over at least one edge.

    ``edges`` lists start and end of each edge in turn.
    """
    ends: dict[str, list[str]] = {}
    for a, b in zip(edges[::2], edges[1::2]):
        ends.setdefault(a, []).append(b)
    for source in sources:
        seen: set[str] = set()
        frontier, distance = [source], 0
        while frontier:
            distance += 1
            frontier = list(dict.fromkeys(b for a in frontier for b in ends.get(a, ()) if b not in seen))
            seen.update(frontier)
            yield from ((source, node, distance) for node in frontier)


def route_hop_distances(requests: DataFrame, key: str = "request_id", seeds: DataFrame | None = None) -> DataFrame:
    """``key, source, destination, distance`` for route graph strings of any size.

    The parsing rules are those of ``parse_route_edges``. A graph travels as one row with a few of
    its sources at a time, all sources or those in ``seeds``, and these rows are dealt evenly over the tasks before the search, so
    neither many graphs in one file nor one large graph waits for a single task. ``seeds`` are pairs of
    ``key, source``. A graph must fit into a row; ``hop_distances`` takes those that don't, as edges.
    """
    parts = F.transform(F.filter(F.split("graph", ",", -1), lambda s: s != ""), lambda s: F.split(s, "->", -1))
    edges = F.array_distinct(F.transform(F.filter(parts, lambda p: F.size(p) >= 2), lambda p: F.array(p[0], p[1])))
    graphs = (requests.where(F.col("graph").isNotNull()).select(F.col(key).alias("key"), edges.alias("pairs"))
              .select("key", F.flatten("pairs").alias("edges"), F.array_distinct(F.transform("pairs", lambda e: e[0])).alias("starts")))
    if seeds is not None:
        # A graph's asked names are narrowed to its own before they are gathered, so they fit where the graph does.
        named = graphs.select("key", F.explode("starts").alias("source"))
        wanted = seeds.where(F.col("source").isNotNull()).select(F.col(key).alias("key"), "source").distinct()
        asked_of = wanted.join(named, ["key", "source"]).groupBy("key").agg(F.collect_list("source").alias("starts"))
        graphs = graphs.drop("starts").join(asked_of, "key")
    first = F.explode(F.sequence(F.lit(1), F.greatest(F.size("starts"), F.lit(1)), F.lit(SOURCES_AT_ONCE)))
    asked = graphs.withColumn("at", first).select("key", "edges", F.slice("starts", F.col("at"), SOURCES_AT_ONCE).alias("sources"))

    def search(batches):
        for batch in batches:
            keys, lists, sources = (batch.column(c).to_pylist() for c in ("key", "edges", "sources"))
            found = [(k, *hop) for k, e, s in zip(keys, lists, sources) for hop in fewest_hops(e, s)]
            columns = list(zip(*found)) if found else [()] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (batch.schema.field("key").type, pa.string(), pa.string(), pa.int32()))],
                names=["key", "source", "destination", "distance"])

    schema = asked.select("key").schema.add("source", "string").add("destination", "string").add("distance", "integer")
    spread = asked.repartition(int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return spread.mapInArrow(search, schema).withColumnRenamed("key", key)
