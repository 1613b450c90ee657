"""Forecasts of arrival delays from what earlier flights made up or lost on their way."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weft.session import materialize

# From coarse to fine; each group lies within one of the group before it.
LEVELS = (["airline"], ["airline", "origin_airport", "destination_airport"],
          ["airline", "origin_airport", "destination_airport", "lateness"])


def lateness() -> Column:
    """Quarter hours by which a flight leaves late, from two early to eight late."""
    return F.floor(F.greatest(F.least("departure_delay", F.lit(120)), F.lit(-30)) / 15)


def forecast_arrival_delays(flights: DataFrame, prior: int = 100) -> DataFrame:
    """The departed flights of the latest month, with ``forecast_delay``: how late each will probably arrive.

    A flight arrives as late as it left, plus what such flights usually lose on the way. That is the
    median over all earlier months, first of all flights, then of the airline, of its route and of
    route and lateness. A group's median counts by its flights, that of the wider group as much as
    ``prior`` flights, so rare routes follow their airline. Rows delivered twice count once. There
    are no rows where no earlier flight has both delays.

    The past is read once, into counts for each group and minute; all medians come from those.
    """
    latest = flights.agg(F.max(F.struct("year", "month")).alias("latest")).first()["latest"] or (None, None)
    year, month = (F.lit(x).cast("int") for x in latest)
    past = flights.where((F.col("year") < year) | ((F.col("year") == year) & (F.col("month") < month)))
    lost = F.col("arrival_delay") - F.col("departure_delay")
    counts = materialize(past.where(lost.isNotNull()).distinct().groupBy(*LEVELS[-1][:3], lateness().alias("lateness"), lost.alias("lost"))
                         .agg(F.count(F.lit(1)).alias("n")))
    usual = F.percentile("lost", F.lit(0.5), F.col("n"))
    everyone = counts.agg(usual).first()[0]

    leaving = (flights.where((F.col("year") == year) & (F.col("month") == month) & F.col("departure_delay").isNotNull()).distinct()
               .withColumn("lateness", lateness()).withColumn("expected", F.lit(everyone).cast("double")).where("expected is not null"))
    for keys in LEVELS:
        groups = counts.groupBy(*keys).agg(usual.alias("usual"), F.sum("n").alias("seen"))
        blended = (F.col("seen") * F.col("usual") + prior * F.col("expected")) / (F.col("seen") + prior)
        leaving = leaving.join(groups, keys, "left").withColumn("expected", F.coalesce(blended, "expected")).drop("usual", "seen")
    return leaving.select("year", "month", "day", "airline", "flight_number", "origin_airport", "destination_airport",
                          "scheduled_departure", "departure_delay", (F.col("departure_delay") + F.col("expected")).alias("forecast_delay"))
