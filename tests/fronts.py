"""A small station dataset with a learnable signal. All names and values are synthetic.

Weather fronts move along a line of stations with a one-day lag between neighbours. Each station
also follows a four-day temperature cycle that can be predicted from its own history.
"""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta

# Forty days in each of three training years and two test years. Each year starts a day later, so
# that calendar features do not leak the phase of the cycle.
DAYS = [
    datetime(2007 + n, 3, 1 + n) + timedelta(day) for n in range(5) for day in range(40)
]
TEMPERATURE_CYCLE = (4, 0, -4, 0)

COUNTRIES = [
    ("AAA", "First", "North", "Alpha"),
    ("BBB", "", "South", "Beta"),
    ("CCC", "Elsewhere", "Isles", "Gamma"),
    ("DDD", "Elsewhere", "Pole", "Delta"),
]

# Each entry is (station ID, city name, country code, baseline minimum temperature, reading dates).
STATIONS = [
    ("001", "First", "AAA", 0, DAYS),
    ("002", "Second", "AAA", 5, DAYS),
    ("003", "", "BBB", 10, DAYS),
    ("004", 'Fourth, "Old"', "BBB", 15, DAYS),
    ("005", "Newcomer", "CCC", 8, DAYS[120:]),
    ("006", "Brief", "DDD", 3, DAYS[117:130]),
]


def build_tables(spell_degrees: float = 0.0) -> dict[str, list[tuple]]:
    """Build the input tables, including a few duplicate and invalid readings.

    One continent has no training rows and another has exactly one. ``spell_degrees`` sets the
    amplitude of long warm and cold spells that make the stations' temperature ranges overlap.
    """
    rng = random.Random(11)
    front_anomalies = [rng.gauss(0, 1.5) for _ in DAYS]
    weather, cities = [], []
    for station_idx, (station, city, iso3, baseline, days) in enumerate(STATIONS):
        cities.append((station, city, iso3, 0.0, 0.8 * station_idx))
        for day in days:
            day_idx = DAYS.index(day)
            spell_anomaly = spell_degrees * math.sin(day_idx / 9)
            min_temp = round(
                baseline
                + spell_anomaly
                + TEMPERATURE_CYCLE[day_idx % 4]
                + front_anomalies[day_idx - station_idx],
                1,
            )
            season = "Spring" if day.day > 20 else "Winter"
            weather.append(
                (station, city, day, season, min_temp, min_temp + 4, min_temp + 9)
            )
    weather += weather[:10]
    weather += [
        ("001", "First", None, None, 1.0, None, None),
        ("099", None, DAYS[0], "", 1, 2, 3),
    ]
    weather += [("002", "Second", DAYS[5], None, None, None, None)]
    return {"daily_weather": weather, "cities": cities, "countries": COUNTRIES}
