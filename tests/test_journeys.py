import datetime
import random

from tests.helpers import assert_same_rows
from tests.test_flights import SCHEMA, flight
from weft.operators import journeys
from weft.operators.flights import earliest_arrivals


def slow_arrivals(rows):
    minutes = lambda t: t // 100 * 60 + t % 100
    legs = set()
    for r in rows:
        try:
            date = datetime.date(*r[:3])
        except ValueError:
            continue
        dep = date.toordinal() * 1440 + minutes(r[9])
        shift = minutes(r[14]) - (minutes(r[9]) + r[12]) % 1440
        legs.add((r[4], r[7], r[8], date, dep, dep + r[12] + (shift + 720) % 1440 - 720))
    best = {}
    for start in {(leg[3].year, leg[1], leg[0]) for leg in legs if (leg[3].month, leg[3].day) == (12, 25)}:
        year, origin, airline = start
        now = {(leg[2], leg[5]) for leg in legs if leg[:2] == (airline, origin) and leg[3] == datetime.date(year, 12, 25)}
        seen, count = set(), 1
        while now:
            seen |= now
            for airport, lands in now:
                if airport != origin:
                    key = (year, origin, airport)
                    best[key] = min(best.get(key, (lands, count)), (lands, count))
            now = {(leg[2], leg[5]) for leg in legs for airport, lands in now
                   if leg[:2] == (airline, airport) and 60 <= leg[4] - lands <= 180} - seen
            count += 1
    day = lambda m: datetime.datetime.fromordinal(m // 1440) + datetime.timedelta(minutes=m % 1440)
    return [(*key, day(lands), count) for key, (lands, count) in best.items()]


def test_equals_search_over_all_journeys(spark):
    rng = random.Random(3)
    rows = []
    for n in range(260):
        dep, length = rng.randrange(24) * 100 + rng.randrange(60), rng.randint(40, 300)
        lands = (dep // 100 * 60 + dep % 100 + length + rng.choice([-120, 0, 60])) % 1440
        rows.append(flight(n, *rng.sample(["SFO", "ORD", "JFK", "DEN", "LAX", "SEA"], 2), 12, rng.choice([24, 25, 25, 26, 27]), dep,
                           lands // 60 * 100 + lands % 60, length, airline=rng.choice(["AA", "BB"]), cancelled=rng.randint(0, 1)))
    rows += [flight(900, "SFO", "HNL", 12, 25, 2400, 300, 330), flight(901, "SFO", "LAX", 2, 30, 900, 1000), rows[0]]
    got = earliest_arrivals(spark.createDataFrame(rows, SCHEMA))
    want = slow_arrivals(rows)
    assert max(w[-1] for w in want) > 2
    assert_same_rows(got, want, ["year", "origin_airport", "destination_airport", "arrival", "flights"])


def test_no_flights(spark):
    assert earliest_arrivals(spark.createDataFrame([], SCHEMA)).count() == 0


def test_many_flights_of_one_day_take_one_round(spark, monkeypatch):
    rounds, keep = [], journeys.materialize
    monkeypatch.setattr(journeys, "materialize", lambda df: rounds.append(1) or keep(df))
    legs = [("AA", f"P{i}", 100 * i, f"P{i + 1}", 100 * i + 40) for i in range(1, 14)]
    got = journeys.fewest_flights(spark.createDataFrame(legs, "airline string, origin string, departs long, airport string, lands long"),
                                  spark.createDataFrame([("AA", "P1", 40, "P0")], "airline string, airport string, lands long, start string"), 60, 180)
    assert_same_rows(got, [(f"P{i}", 100 * i - 60, "P0", i) for i in range(1, 15)], ["airport", "lands", "start", "flights"])
    assert len(rounds) <= 7
