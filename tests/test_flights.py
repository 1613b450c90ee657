import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_matches_sql, assert_same_rows
from weft.operators.flights import delay_report, missed_connections, one_stop_connections, with_actual_minutes
from weft.plans import flights

COLUMNS = ("year month day day_of_week airline flight_number tail_number origin_airport destination_airport "
           "scheduled_departure departure_time departure_delay scheduled_time elapsed_time scheduled_arrival "
           "arrival_time arrival_delay diverted cancelled cancellation_reason").split()
SCHEMA = ("year int, month int, day int, day_of_week int, airline string, flight_number int, tail_number string, "
          "origin_airport string, destination_airport string, scheduled_departure int, departure_time int, "
          "departure_delay int, scheduled_time int, elapsed_time int, scheduled_arrival int, arrival_time int, "
          "arrival_delay int, diverted int, cancelled int, cancellation_reason string")


def flight(number, origin, dest, month, day, dep, arr, sched_time=240, elapsed=240, delay=0,
           airline="AA", cancelled=0):
    return (2026, month, day, 1, airline, number, "N1", origin, dest, dep, dep, delay, sched_time, elapsed,
            arr, arr, 0, 0, cancelled, None)


def legs():
    # First legs: a departs 800 lands 1400 (shift 120); b departs 1830 lands 30 (shift -1320, 120 normalised).
    rows = [flight(1, "SFO", "ORD", 12, 10, 800, 1400, delay=5, elapsed=235),
            flight(2, "SFO", "ORD", 12, 10, 1830, 30)]
    seconds = [(10, 12, 10, 1459), (11, 12, 10, 1500), (12, 12, 10, 1700), (13, 12, 10, 1701),
               (14, 11, 10, 1600), (15, 12, 11, 200)]
    rows += [flight(n, "ORD", "JFK", m, d, dep, (dep + 200) % 2400, sched_time=140, elapsed=140)
             for n, m, d, dep in seconds]
    rows += [flight(16, "ORD", "JFK", 12, 10, 1600, 1800, cancelled=1),
             flight(17, "ORD", "JFK", 12, 10, 1600, 1800, airline="BB"),
             flight(18, "ORD", "JFK", 12, 10, 1600, 1800, delay=None)]
    return rows


@pytest.fixture()
def table(spark):
    return spark.createDataFrame(legs(), SCHEMA)


def test_default_rule(table):
    conn = one_stop_connections(table, "SFO", "JFK")
    layovers = sorted((r.origin_departure_delay, r.stop_over_departure_delay) for r in conn.collect())
    assert len(layovers) == 3 and all(o == 5 for o, _ in layovers)


def test_corrected_rule(table):
    conn = one_stop_connections(table, "SFO", "JFK", same_month=True, normalize_shift=True)
    assert sorted(r.origin_departure_delay for r in conn.collect()) == [0, 5, 5]


def test_actual_minutes(spark, table):
    times = {r.flight_number: (r.departure_minute, r.arrival_minute) for r in with_actual_minutes(table).collect()}
    assert times[1] == (10 * 1440 + 485, 10 * 1440 + 485 + 235 + 120)
    assert times[2] == (10 * 1440 + 1110, 10 * 1440 + 1110 + 240 - 1320)
    assert times[18] == (None, None)


SQL_PLANS = [n[:-4].lower() for n in dir(flights) if n.endswith("_SQL") and not n.startswith("_")]


@pytest.mark.parametrize("name", SQL_PLANS)
def test_plans_match_sql(spark, sf001, duck001, name):
    assert_matches_sql(getattr(flights, name)(spark, sf001), duck001, getattr(flights, name.upper() + "_SQL"))


def test_bucketed_join_equals_plain_band_join(spark, sf001):
    legs_df = with_actual_minutes(spark.read.parquet(f"{sf001}/flights.parquet").where("cancelled = 0"))
    a, b = legs_df.alias("a"), legs_df.alias("b")
    plain = a.join(b, (F.col("a.airline") == F.col("b.airline"))
                   & (F.col("a.destination_airport") == F.col("b.origin_airport"))
                   & (F.col("b.departure_minute") - F.col("a.arrival_minute")).between(60, 180)).count()
    banded = one_stop_connections(spark.read.parquet(f"{sf001}/flights.parquet"), None, None).count()
    assert banded == plain


def test_delay_report_counts_copies_once(spark):
    rows = [flight(1, "SFO", "ORD", 1, 1, 800, 1400, delay=-4), flight(2, "SFO", "ORD", 1, 2, 800, 1400, delay=10),
            flight(3, "SFO", "ORD", 1, 3, 800, 1400, delay=None, cancelled=1), flight(4, "SFO", "ORD", 2, 3, 800, 1400)]
    report = delay_report(spark.createDataFrame(rows + rows[:2], SCHEMA)
                          .withColumn("arrival_delay", F.when(F.col("flight_number") < 3, F.col("flight_number") * 5)))
    assert_same_rows(report, [(2026, 1, "AA", "SFO", 3, 1, 0, 3.0, 7.5, 7.5), (2026, 2, "AA", "SFO", 1, 0, 0, 0.0, None, None)])


def test_missed_connections_by_hand(spark):
    # The first leg lands at 14:00 on 31 January, 200 minutes late in one case; seconds leave an hour or more later.
    first = [flight(1, "SFO", "ORD", 1, 31, 800, 1400), flight(2, "SFO", "ORD", 1, 31, 800, 1400, delay=200)]
    rows = [*first, first[0], flight(3, "ORD", "JFK", 1, 31, 1500, 1700), flight(4, "ORD", "JFK", 1, 31, 1700, 1900, cancelled=1),
            flight(5, "ORD", "JFK", 1, 31, 1701, 1901), flight(6, "ORD", "SFO", 1, 31, 1500, 1700),
            flight(7, "SFO", "ORD", 1, 31, 1700, 2300), flight(8, "ORD", "JFK", 2, 1, 30, 230, delay=None),
            flight(9, "ORD", "JFK", 2, 30, 1500, 1700)]
    found = missed_connections(spark.createDataFrame(rows, SCHEMA))
    assert_same_rows(found, [("AA", "SFO", "ORD", "JFK", 5, 3)])


def test_missed_connections_with_unknown_values(spark):
    # A flight without a scheduled duration lands at no known time but can still be a second leg; one without an airline or airport is none.
    rows = [flight(1, "SFO", "ORD", 1, 31, 800, 1400), flight(2, "SFO", "ORD", 1, 31, 800, 1400, sched_time=None),
            flight(3, "ORD", "JFK", 1, 31, 1500, 1700, sched_time=None), flight(3, "ORD", "JFK", 1, 31, 1500, 1700, sched_time=None),
            flight(4, "ORD", "JFK", 1, 31, 1500, 1700, elapsed=None, delay=None), flight(5, "ORD", "JFK", 1, 31, 1500, 1700, airline=None),
            flight(6, None, "JFK", 1, 31, 1500, 1700), flight(7, "ORD", None, 1, 31, 1500, 1700), flight(8, "ORD", "JFK", 1, None, 1500, 1700),
            flight(9, "ORD", "JFK", 1, 31, None, 1700), flight(10, "ORD", "JFK", 1, 31, 1500, 1700, cancelled=None)]
    assert_same_rows(missed_connections(spark.createDataFrame(rows, SCHEMA)), [("AA", "SFO", "ORD", "JFK", 3, 0)])


def test_departure_report_keeps_null_and_empty_codes(spark, tmp_out):
    rows = [flight(1, "ORD", "JFK", 12, 25, 800, 1000), flight(2, "ORD", "JFK", 12, 25, 1159, 1300, airline=""),
            flight(3, "ORD", "SFO", 12, 25, 900, 1000, airline=None, cancelled=1), flight(3, "ORD", "SFO", 12, 25, 900, 1000, airline=None),
            flight(4, "ORD", 'J"K', 12, 25, 1100, 1300), flight(5, "ORD", "JFK", 12, 25, 1200, 1300), flight(6, "ORD", "JFK", 12, 25, 759, 1300),
            flight(7, "ORD", "JFK", 11, 25, 900, 1000), flight(8, "JFK", "ORD", 12, 25, 900, 1000)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_out}/flights.parquet")
    assert_same_rows(flights.christmas_ord_departures(spark, tmp_out),
                     [("AA", "ORD", "JFK"), ("", "ORD", "JFK"), (None, "ORD", "SFO"), (None, "ORD", "SFO"), ("AA", "ORD", 'J"K')])
