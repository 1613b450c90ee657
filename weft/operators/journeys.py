"""Fewest flights of journeys by timetable, searched one day of an airline at a time."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.session import materialize

FAR = 1 << 20
LANDING = ["airline", "airport", "lands", "start"]
FOUND = "airline string, airport string, lands bigint, start string, flights int, day bigint, first boolean"


def _ride(key: tuple, legs: pd.DataFrame, reached: pd.DataFrame, low: int, high: int, span: int) -> pd.DataFrame:
    """Landings that the ``legs`` of one day add to those ``reached``, with the fewest flights for each start.

    Kept are the first landing at each airport and those from which a flight of another day can be taken.
    """
    airline, day = key
    names, ids = np.unique(np.concatenate([legs["origin"], legs["airport"], reached["airport"]]).astype(str), return_inverse=True)
    origin, target, airport = np.split(ids, [len(legs), 2 * len(legs)])
    starts, start = np.unique(reached["start"].to_numpy(str), return_inverse=True)
    departs, lands, since = (c.to_numpy(np.int64) for c in (legs["departs"], legs["lands"], reached["lands"]))
    zero = min(departs.min(), lands.min(), since.min()) - high
    width = max(departs.max(), lands.max(), since.max()) - zero + 1
    place = lambda where, minute: where * width + minute - zero
    # Landings in the order of airport and minute, so what a flight can take on is a range of them.
    places, at = np.unique(np.concatenate([place(target, lands), place(airport, since)]), return_inverse=True)
    flights = np.full((len(places) + 1, len(starts)), FAR, np.int32)
    np.minimum.at(flights, (at[len(legs):], start), reached["flights"].to_numpy(np.int32))
    known = flights.copy()
    first = np.searchsorted(places, place(origin, departs - high), "left")
    last = np.searchsorted(places, place(origin, departs - low), "right")
    used = np.flatnonzero(first < last)
    used = used[np.argsort(first[used], kind="stable")]
    ranges = np.column_stack([first[used], last[used]]).ravel()
    by_end = np.argsort(at[used], kind="stable")
    ends, heads = np.unique(at[used][by_end], return_index=True)
    while len(used):
        taken = np.minimum.reduceat(flights, ranges, axis=0)[::2] + 1
        better = np.minimum(flights[ends], np.minimum.reduceat(taken[by_end], heads, axis=0))
        if (better == flights[ends]).all():
            break
        flights[ends] = better
    row, col = np.nonzero(flights < known)
    where, minute = np.divmod(places[row], width)
    minute += zero
    earliest = np.zeros(len(row), bool)
    earliest[np.unique(where * len(starts) + col, return_index=True)[1]] = True
    keep = earliest | ((minute + low) // span != day) | ((minute + high) // span != day)
    row, col, where, minute, earliest = (c[keep] for c in (row, col, where, minute, earliest))
    text = lambda values: np.asarray(values, object)
    return pd.DataFrame({"airline": text([airline] * len(row)), "airport": text(names[where]), "lands": minute, "start": text(starts[col]),
                         "flights": flights[row, col], "day": np.full(len(row), day, np.int64), "first": earliest})


def fewest_flights(legs: DataFrame, begun: DataFrame, min_layover: int, max_layover: int, span: int = 1440) -> DataFrame:
    """``airport, lands, start, flights``: landings of every journey that goes on from ``begun``, at least the earliest at each airport.

    ``legs(airline, origin, departs, airport, lands)`` are flights in minutes, ``begun(airline, airport, lands, start)``
    the landings of first flights. Each next flight is of the same airline and leaves after a layover within the bounds.

    One task searches the flights that one airline starts within ``span`` minutes, any number of them in a row. Only landings
    from which a flight of another span can be taken are handed on, so there are about as many rounds as spans.
    """
    legs = materialize(legs.withColumn("day", F.floor(F.col("departs") / span)))

    def ride(key: tuple, flights: pd.DataFrame, reached: pd.DataFrame) -> pd.DataFrame:
        if flights.empty or reached.empty:
            return pd.DataFrame()
        return _ride(key, flights, reached, min_layover, max_layover, span)

    def boarding(found: DataFrame) -> DataFrame:
        """The landings by the days on which the next flight can leave, without the day just searched."""
        days = F.array_distinct(F.array(*(F.floor((F.col("lands") + wait) / span) for wait in (min_layover, max_layover))))
        return (found.select(*LANDING, "flights", F.col("day").alias("searched"), F.explode(days).alias("day"))
                .where("searched is null or searched <> day").groupBy(*LANDING, "day").agg(F.min("flights").alias("flights")))

    # New columns, since first flights may come from the same table as the legs, with which they are grouped.
    begun = materialize(begun.distinct().select(*(F.col(c).alias(c) for c in LANDING), F.lit(1).alias("flights"), F.lit(None).cast("bigint").alias("day")))
    result = begun.select("airport", "lands", "start", "flights")
    told = changed = materialize(boarding(begun))
    while not changed.isEmpty():
        open_legs = legs.join(changed.select("airline", "day").distinct(), ["airline", "day"], "left_semi")
        found = materialize(open_legs.groupBy("airline", "day").cogroup(changed.groupBy("airline", "day")).applyInPandas(ride, FOUND))
        result = result.union(found.where("first").select("airport", "lands", "start", "flights"))
        before = told.groupBy(*LANDING, "day").agg(F.min("flights").alias("before"))
        changed = materialize(boarding(found).join(before, [*LANDING, "day"], "left").where("before is null or flights < before").drop("before"))
        told = told.union(changed)
    return result
