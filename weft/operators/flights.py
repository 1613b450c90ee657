"""Flight operators: departure windows, actual times in local minutes, one-stop connections.

Times: minutes(t) = (t div 100) * 60 + t mod 100 for HHMM t. A flight's actual departure
is day * 1440 + minutes(scheduled_departure) + departure_delay, in origin-local minutes of
the month. The time-zone shift is minutes(scheduled_arrival) minus the origin-local
scheduled arrival ((minutes(scheduled_departure) + scheduled_time) mod 1440); the actual
arrival is departure + elapsed_time + shift, in destination-local minutes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weft.functions.clock import MINUTES_PER_DAY, hhmm_minutes, normalize_shift
from weft.operators.journeys import fewest_flights

LEG_COLUMNS = ("month", "airline", "origin_airport", "destination_airport", "departure_delay", "arrival_delay")


def departures_in_window(flights: DataFrame, origin: str = "ORD", month: int = 12, day: int = 25,
                         start: int = 800, end: int = 1200) -> DataFrame:
    """``airline, origin_airport, destination_airport`` of flights leaving ``origin`` on the day
    with ``start <= scheduled_departure < end``; repeats and cancelled flights stay.

    The predicates are on bare columns, so they reach the Parquet scan.
    """
    return flights.where(
        (F.col("origin_airport") == origin) & (F.col("month") == month) & (F.col("day") == day)
        & (F.col("scheduled_departure") >= start) & (F.col("scheduled_departure") < end)
    ).select("airline", "origin_airport", "destination_airport")


def with_actual_minutes(flights: DataFrame, normalize: bool = False) -> DataFrame:
    """Add ``departure_minute`` and ``arrival_minute``; null when an input is null.

    With ``normalize`` the shift is brought into [-720, 720), which corrects flights whose
    scheduled arrival crosses midnight between the two local clocks.
    """
    dep_clock = hhmm_minutes(F.col("scheduled_departure"))
    shift = hhmm_minutes(F.col("scheduled_arrival")) - (dep_clock + F.col("scheduled_time")) % MINUTES_PER_DAY
    if normalize:
        shift = normalize_shift(shift)
    departure = F.col("day") * MINUTES_PER_DAY + dep_clock + F.col("departure_delay")
    return (flights.withColumn("departure_minute", departure.cast("int"))
            .withColumn("arrival_minute", (F.col("departure_minute") + F.col("elapsed_time") + shift).cast("int")))


def _legs(flights: DataFrame, normalize: bool) -> DataFrame:
    legs = with_actual_minutes(flights.where(F.col("cancelled") == 0), normalize)
    return legs.select(*LEG_COLUMNS, "departure_minute", "arrival_minute")


def one_stop_connections(flights: DataFrame, origin: str | None = "SFO", destination: str | None = "JFK",
                         min_layover: int = 60, max_layover: int = 180, same_month: bool = False,
                         normalize_shift: bool = False, distinct_ends: bool = False) -> DataFrame:
    """Pairs of non-cancelled legs on one airline where leg 1 lands where leg 2 starts and
    ``min_layover <= dep(leg 2) - arr(leg 1) <= max_layover``.

    ``origin`` / ``destination`` restrict the first leg's origin and the second leg's
    destination (None for any). ``same_month`` also requires equal months and
    ``distinct_ends`` a destination other than the origin.

    The layover band becomes an equi-join key: second legs fall into time buckets as wide
    as the band, and each first leg probes the at most two buckets its band can reach. A
    busy stopover is thus split by time instead of landing in one join task.
    """
    width = max_layover - min_layover + 1
    legs = _legs(flights, normalize_shift)
    first = legs if origin is None else legs.where(F.col("origin_airport") == origin)
    second = legs if destination is None else legs.where(F.col("destination_airport") == destination)
    first = first.where(F.col("arrival_minute").isNotNull())
    second = second.where(F.col("departure_minute").isNotNull())
    low_bucket = F.floor((F.col("arrival_minute") + min_layover) / width)
    first = first.withColumn("bucket", F.explode(F.array(low_bucket, low_bucket + 1)))
    second = second.withColumn("bucket", F.floor(F.col("departure_minute") / width))
    a, b = first.alias("a"), second.alias("b")
    cond = ((F.col("a.airline") == F.col("b.airline"))
            & (F.col("a.destination_airport") == F.col("b.origin_airport"))
            & (F.col("a.bucket") == F.col("b.bucket")))
    if same_month:
        cond = cond & (F.col("a.month") == F.col("b.month"))
    layover = F.col("b.departure_minute") - F.col("a.arrival_minute")
    cond = cond & layover.between(min_layover, max_layover)
    if distinct_ends:
        cond = cond & (F.col("a.origin_airport") != F.col("b.destination_airport"))
    return a.join(b, cond).select(
        F.col("a.airline").alias("airline"), F.col("a.origin_airport").alias("origin_airport"),
        F.col("a.destination_airport").alias("stopover_airport"),
        F.col("b.destination_airport").alias("destination_airport"),
        F.col("a.departure_delay").alias("origin_departure_delay"),
        F.col("a.arrival_delay").alias("stopover_arrival_delay"),
        F.col("b.departure_delay").alias("stop_over_departure_delay"),
        F.col("b.arrival_delay").alias("destination_arrival_delay"),
        layover.alias("layover_minutes"))


CONNECTION_KEYS = ["airline", "origin_airport", "stopover_airport", "destination_airport"]
CONNECTION_COLUMNS = CONNECTION_KEYS + ["origin_departure_delay", "stopover_arrival_delay",
                                        "stop_over_departure_delay", "destination_arrival_delay"]


def connection_totals(flights: DataFrame, min_layover: int = 60, max_layover: int = 180) -> DataFrame:
    """Per connection route: ``connections``, ``avg_layover`` minutes and ``late_departure_share``.

    The pairs are those of ``one_stop_connections`` with legs in one month, normalised shift and
    distinct ends, but they are never listed: legs are counted by route and minute first, and
    each pair of minutes adds the product of its counts. The late share is the share of connections
    whose second leg left after its scheduled time.
    """
    width = max_layover - min_layover + 1
    legs = _legs(flights, True)
    route = ["airline", "month", "origin_airport", "destination_airport"]
    landed = (legs.where(F.col("arrival_minute").isNotNull()).groupBy(*route, "arrival_minute").agg(F.count(F.lit(1)).alias("n")))
    left = (legs.where(F.col("departure_minute").isNotNull()).groupBy(*route, "departure_minute")
            .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("departure_delay") > 0).alias("late")))
    low = F.floor((F.col("arrival_minute") + min_layover) / width)
    a = landed.withColumn("bucket", F.explode(F.array(low, low + 1))).alias("a")
    b = left.withColumn("bucket", F.floor(F.col("departure_minute") / width)).alias("b")
    layover = F.col("b.departure_minute") - F.col("a.arrival_minute")
    met = a.join(b, (F.col("a.airline") == F.col("b.airline")) & (F.col("a.month") == F.col("b.month"))
                 & (F.col("a.destination_airport") == F.col("b.origin_airport")) & (F.col("a.bucket") == F.col("b.bucket"))
                 & layover.between(min_layover, max_layover) & (F.col("a.origin_airport") != F.col("b.destination_airport")))
    pairs = F.col("a.n") * F.col("b.n")
    totals = met.groupBy(F.col("a.airline").alias("airline"), F.col("a.origin_airport").alias("origin_airport"),
                         F.col("a.destination_airport").alias("stopover_airport"), F.col("b.destination_airport").alias("destination_airport")).agg(
        F.sum(pairs).alias("connections"), F.sum(pairs * layover).alias("minutes"), F.sum(F.col("a.n") * F.col("b.late")).alias("late"))
    return totals.select(*CONNECTION_KEYS, "connections", (F.col("minutes") / F.col("connections")).alias("avg_layover"),
                         (F.col("late") / F.col("connections")).alias("late_departure_share"))


def delay_report(flights: DataFrame) -> DataFrame:
    """Per year, month, airline and origin: flights, cancellations, diversions and delay averages.

    A flight delivered twice, with every column equal, counts once. The exact median keeps a count
    for each distinct delay, so a busy airport stays small.
    """
    return flights.distinct().groupBy("year", "month", "airline", "origin_airport").agg(
        F.count(F.lit(1)).alias("flights"), F.count_if(F.col("cancelled") == 1).alias("cancelled"),
        F.count_if(F.col("diverted") == 1).alias("diverted"),
        F.avg("departure_delay").alias("mean_departure_delay"), F.avg("arrival_delay").alias("mean_arrival_delay"),
        F.median("arrival_delay").alias("median_arrival_delay"))


def missed_connections(flights: DataFrame, min_layover: int = 60, max_layover: int = 180) -> DataFrame:
    """Per connection route: ``planned`` one-stop connections by schedule and how many were ``missed``.

    Times are minutes since 1970, so connections reach across midnight and month ends; flights without
    a valid date are left out and copies count once. A connection is missed if a leg was cancelled
    or diverted, or if the second leg left before the first landed; unknown times miss nothing.
    Legs meet in time buckets as wide as the band.
    """
    width = max_layover - min_layover + 1
    date = F.try_make_timestamp_ntz("year", "month", "day", F.lit(0), F.lit(0), F.lit(0)).cast("date")
    clock = hhmm_minutes(F.col("scheduled_departure"))
    shift = normalize_shift(hhmm_minutes(F.col("scheduled_arrival")) - (clock + F.col("scheduled_time")) % MINUTES_PER_DAY)
    departs = F.unix_date(date) * MINUTES_PER_DAY + clock
    left = departs + F.col("departure_delay")
    # Both sides of the join filter the same rows, so copies are sorted out once for both.
    legs = flights.distinct().select(
        "airline", "origin_airport", "destination_airport", departs.alias("departs"), (departs + F.col("scheduled_time") + shift).alias("arrives"),
        left.alias("left"), (left + F.col("elapsed_time") + shift).alias("landed"), F.floor(departs / width).alias("bucket"),
        F.coalesce((F.col("cancelled") == 1) | (F.col("diverted") == 1), F.lit(False)).alias("broken")
    ).where("airline is not null and origin_airport is not null and destination_airport is not null and departs is not null and bucket is not null")
    low = F.floor((F.col("arrives") + min_layover) / width)
    # An unknown arrival has no bucket, so it meets nothing whatever stands for it.
    a = legs.withColumn("bucket", F.explode(F.array(low, low + 1))).withColumn("arrives", F.coalesce("arrives", F.lit(0))).alias("a")
    b = legs.alias("b")
    met = a.join(b, (F.col("a.airline") == F.col("b.airline")) & (F.col("a.destination_airport") == F.col("b.origin_airport"))
                 & (F.col("a.bucket") == F.col("b.bucket"))
                 & (F.col("b.departs") - F.col("a.arrives")).between(min_layover, max_layover)
                 & (F.col("a.origin_airport") != F.col("b.destination_airport")))
    missed = F.col("a.broken") | F.col("b.broken") | F.coalesce(F.col("b.left") < F.col("a.landed"), F.lit(False))
    return met.groupBy(F.col("a.airline").alias("airline"), F.col("a.origin_airport").alias("origin_airport"),
                       F.col("a.destination_airport").alias("stopover_airport"),
                       F.col("b.destination_airport").alias("destination_airport")).agg(
        F.count(F.lit(1)).alias("planned"), F.count_if(missed).alias("missed"))


def scheduled_hour() -> Column:
    """The origin-local clock hour of a flight's scheduled departure; 2400 falls on the next day, an invalid date gives null."""
    day = F.try_make_timestamp_ntz("year", "month", "day", F.lit(0), F.lit(0), F.lit(0))
    return day + F.make_dt_interval(F.lit(0), F.floor(F.col("scheduled_departure") / 100).cast("int") + F.floor(F.col("scheduled_departure") % 100 / 60).cast("int"))


def earliest_arrivals(flights: DataFrame, month: int = 12, day: int = 25, min_layover: int = 60, max_layover: int = 180) -> DataFrame:
    """``year, origin_airport, destination_airport, arrival, flights``: how soon a traveller gets anywhere by timetable.

    The first flight leaves on the given day; each next one is of the same airline and leaves between
    ``min_layover`` and ``max_layover`` minutes after the last landed. ``arrival`` is the earliest local
    time, ``flights`` the fewest flights that get there by then. Flights without a valid date are left out.

    Being early is not always better, since a flight may leave too late to wait for. The search therefore
    runs over landings (airline, airport, minute), each with the fewest flights from each start.
    """
    date = F.try_make_timestamp_ntz("year", "month", "day", F.lit(0), F.lit(0), F.lit(0)).cast("date")
    clock = hhmm_minutes(F.col("scheduled_departure"))
    shift = normalize_shift(hhmm_minutes(F.col("scheduled_arrival")) - (clock + F.col("scheduled_time")) % MINUTES_PER_DAY)
    departs = F.unix_date(date).cast("long") * MINUTES_PER_DAY + clock
    legs = flights.select("airline", F.col("origin_airport").alias("origin"), F.col("destination_airport").alias("airport"), date.alias("date"), departs.alias("departs"),
                          (departs + F.col("scheduled_time") + shift).alias("lands")).where("departs is not null and lands is not null").distinct()
    first = legs.where((F.month("date") == month) & (F.dayofmonth("date") == day))
    begun = first.select("airline", "airport", "lands", F.concat_ws(" ", F.year("date").cast("string"), "origin").alias("start"))
    # Nothing that leaves before the first such day can be part of a journey.
    later = legs.join(first.agg(F.min("departs").alias("opens")), F.col("departs") >= F.col("opens"))
    found = fewest_flights(later.select("airline", "origin", "departs", "airport", "lands"), begun, min_layover, max_layover)
    reached = found.select(F.substring_index("start", " ", 1).cast("int").alias("year"), F.expr("substring(start, instr(start, ' ') + 1)").alias("origin_airport"),
                           F.col("airport").alias("destination_airport"), F.struct(F.col("lands").alias("minute"), F.col("flights").alias("distance")).alias("way"))
    best = reached.where("origin_airport <> destination_airport").groupBy("year", "origin_airport", "destination_airport").agg(F.min("way").alias("way"))
    arrival = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00' + make_dt_interval(0, 0, way.minute)")
    return best.select("year", "origin_airport", "destination_airport", arrival.alias("arrival"), F.col("way.distance").alias("flights"))
