"""Flight jobs over ``flights``: a departure report, actual times and one-stop connections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weft.operators import flights as fl
from weft.operators.forecast import forecast_arrival_delays
from weft.session import scratch_path
from weft.sources.delimited import read_report_csv, write_report_csv
from weft.sources.tables import read_table
from pyspark.sql.types import StringType, StructField, StructType


def _flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flights")


REPORT_SCHEMA = StructType([StructField(c, StringType()) for c in
                            ("airline", "origin_airport", "destination_airport")])


def christmas_ord_departures(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """``airline, origin_airport, destination_airport``: ORD departures on 25 December, 08:00 to before 12:00.

    The report is exported as CSV with a header and every field quoted, and read back.
    """
    path = f"{out_dir.rstrip('/')}/christmas_ord_departures" if out_dir else scratch_path(spark, "ord-report")
    write_report_csv(fl.departures_in_window(_flights(spark, data_dir)), path)
    return read_report_csv(spark, path, REPORT_SCHEMA)


def flight_actual_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each flight's actual departure and arrival in local minutes of the month."""
    timed = fl.with_actual_minutes(_flights(spark, data_dir))
    return timed.select("month", "day", "airline", "flight_number", "origin_airport", "destination_airport",
                        "scheduled_departure", "departure_minute", "arrival_minute")


def sfo_jfk_one_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """SFO to JFK connections with a 60 to 180 minute layover, by the report's formula (month ignored)."""
    return fl.one_stop_connections(_flights(spark, data_dir), "SFO", "JFK").select(*fl.CONNECTION_COLUMNS)


def sfo_jfk_one_stop_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """SFO to JFK connections with legs in the same month and the time-zone shift normalised."""
    return fl.one_stop_connections(_flights(spark, data_dir), "SFO", "JFK", same_month=True,
                                   normalize_shift=True).select(*fl.CONNECTION_COLUMNS)


def one_stop_connection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connections per airline, origin, stopover and destination by the corrected rule."""
    return fl.connection_totals(_flights(spark, data_dir)).select(*fl.CONNECTION_KEYS, "connections")


def one_stop_connection_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per connection route by the corrected rule: connections, average layover and the share
    of connections whose second leg departed late."""
    return fl.connection_totals(_flights(spark, data_dir))


def flight_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly punctuality of each airline at each departure airport: counts, mean and median delays."""
    return fl.delay_report(_flights(spark, data_dir))


def earliest_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """When a traveller who sets out on 25 December first reaches each airport from each other one."""
    return fl.earliest_arrivals(_flights(spark, data_dir))


def arrival_delay_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late each departed flight of the latest month will probably arrive, learned from all earlier months."""
    return forecast_arrival_delays(_flights(spark, data_dir))


def missed_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per connection route: the connections its schedule offers and how many were missed."""
    return fl.missed_connections(_flights(spark, data_dir))


# DuckDB statements over the view ``flights``.
def _times(normalize: bool) -> str:
    m = "((scheduled_departure // 100) * 60 + scheduled_departure % 100)"
    shift = f"((scheduled_arrival // 100) * 60 + scheduled_arrival % 100) - ({m} + scheduled_time) % 1440"
    if normalize:
        shift = f"(((({shift}) + 720) % 1440 + 1440) % 1440 - 720)"
    dep = f"(day * 1440 + {m} + departure_delay)"
    return f"SELECT *, {dep} AS dep, {dep} + elapsed_time + ({shift}) AS arr FROM flights WHERE cancelled = 0"


def _pairs(normalize: bool, same_month: bool, ends: str, extra: str = "", layover: bool = False) -> str:
    month = "AND a.month = b.month" if same_month else ""
    wait = ", b.dep - a.arr AS layover_minutes" if layover else ""
    return (f"SELECT a.airline, a.origin_airport, a.destination_airport AS stopover_airport, b.destination_airport, "
            f"a.departure_delay AS origin_departure_delay, a.arrival_delay AS stopover_arrival_delay, "
            f"b.departure_delay AS stop_over_departure_delay, b.arrival_delay AS destination_arrival_delay{wait} "
            f"FROM ({_times(normalize)}) a JOIN ({_times(normalize)}) b ON a.airline = b.airline "
            f"AND a.destination_airport = b.origin_airport {month} AND b.dep - a.arr BETWEEN 60 AND 180 "
            f"{ends} {extra}")


CHRISTMAS_ORD_DEPARTURES_SQL = ("SELECT airline, origin_airport, destination_airport FROM flights WHERE "
                                "origin_airport = 'ORD' AND month = 12 AND day = 25 AND scheduled_departure >= 800 "
                                "AND scheduled_departure < 1200")
FLIGHT_ACTUAL_TIMES_SQL = (f"SELECT month, day, airline, flight_number, origin_airport, destination_airport, "
                           f"scheduled_departure, dep::INTEGER AS departure_minute, arr::INTEGER AS arrival_minute "
                           f"FROM ({_times(False).replace(' WHERE cancelled = 0', '')})")
SFO_JFK_ONE_STOP_SQL = _pairs(False, False, "AND a.origin_airport = 'SFO' AND b.destination_airport = 'JFK'")
SFO_JFK_ONE_STOP_CORRECTED_SQL = _pairs(True, True, "AND a.origin_airport = 'SFO' AND b.destination_airport = 'JFK'")
ONE_STOP_CONNECTION_COUNTS_SQL = (
    f"SELECT airline, origin_airport, stopover_airport, destination_airport, count(*)::BIGINT AS connections "
    f"FROM ({_pairs(True, True, 'AND a.origin_airport <> b.destination_airport')}) "
    f"GROUP BY airline, origin_airport, stopover_airport, destination_airport")
ONE_STOP_CONNECTION_DELAYS_SQL = (
    f"SELECT airline, origin_airport, stopover_airport, destination_airport, count(*)::BIGINT AS connections, "
    f"avg(layover_minutes)::DOUBLE AS avg_layover, "
    f"avg(CASE WHEN stop_over_departure_delay > 0 THEN 1 ELSE 0 END)::DOUBLE AS late_departure_share "
    f"FROM ({_pairs(True, True, 'AND a.origin_airport <> b.destination_airport', layover=True)}) "
    f"GROUP BY airline, origin_airport, stopover_airport, destination_airport")
FLIGHT_DELAY_REPORT_SQL = (
    "SELECT year, month, airline, origin_airport, count(*) AS flights, count(*) FILTER (cancelled = 1) AS cancelled, "
    "count(*) FILTER (diverted = 1) AS diverted, avg(departure_delay), avg(arrival_delay), median(arrival_delay) "
    "FROM (SELECT DISTINCT * FROM flights) GROUP BY year, month, airline, origin_airport")
_PLANNED = (
    "SELECT *, dep + scheduled_time + shift AS arr, dep + departure_delay AS act_dep, "
    "dep + departure_delay + elapsed_time + shift AS act_arr FROM (SELECT *, "
    "1440 * (try_cast(year || '-' || month || '-' || day AS DATE) - DATE '1970-01-01') + clock AS dep, "
    "(((scheduled_arrival // 100) * 60 + scheduled_arrival % 100 - (clock + scheduled_time) % 1440 + 720) % 1440 + 1440) "
    "% 1440 - 720 AS shift FROM (SELECT DISTINCT *, (scheduled_departure // 100) * 60 + scheduled_departure % 100 AS clock "
    "FROM flights))")
MISSED_CONNECTIONS_SQL = (
    f"WITH f AS ({_PLANNED}) SELECT a.airline, a.origin_airport, a.destination_airport, b.destination_airport, "
    f"count(*), count(*) FILTER (a.cancelled = 1 OR a.diverted = 1 OR b.cancelled = 1 OR b.diverted = 1 "
    f"OR b.act_dep < a.act_arr) FROM f a JOIN f b ON a.airline = b.airline AND a.destination_airport = b.origin_airport "
    f"AND a.origin_airport <> b.destination_airport AND b.dep - a.arr BETWEEN 60 AND 180 GROUP BY ALL")
