"""A small station dataset that combines all edge cases. All names, lines and values are synthetic."""

from __future__ import annotations

import json
import math
import random
from datetime import datetime, timedelta

SEASONS = ("Winter", "Spring", "Summer", "Autumn")

COUNTRIES = [
    ("AAA", "Hub", "North", "Alpha"),
    ("BBB", 'Old "Port", East', "South", "Alpha"),
    ("BBB", 'Old "Port", East', "Coast", "Alpha"),
    ("CCC", "Zül", "Isles", "Beta"),
    ("DDD", "Éva ", "Isles", "Beta"),
    ("DDD", "Éva ", "Isles", "Beta"),
    ("EEE", None, None, "Beta"),
    ("FFF", "", "Pole", "Gamma"),
    ("GGG", "Nowhere", "Pole", "Gamma"),
    (None, "Hub", "North", "Alpha"),
]

CITIES = [
    ("001", "Hub", "AAA", 50.0, 10.0),
    ("1", "Hub", "AAA", 50.0, 10.0),
    ("002", "Hub", "AAA", 50.1, 10.1),
    ("003", 'Old "Port", East', "BBB", -17.0, 179.95),
    ("004", "Zül", "CCC", -17.0, -179.95),
    ("004", "Zül", "CCC", -17.1, -179.9),
    ("005", " ÉVA", "DDD", 49.6, 10.2),
    ("006", "Hub", "DDD", -999.0, -999.0),
    ("007", "Far", "EEE", 89.95, 0.0),
    ("008", "", "FFF", 89.95, 180.0),
    ("X09", " Two\r\nLines ", "CCC", 89.2, -90.0),
    ("010", "Stuck", "AAA", 50.3, 10.0),
    ("010", "Stuck", "AAA", 50.3, 10.0),
    ("011", "Late", "GGG", 0.0, 0.0),
    ("012", "Lost", "zzz", None, 3.0),
    ("013", None, "AAA", -0.0, 0.0),
    (None, "Nowhere", "GGG", 1.0, 1.0),
]

# Each time series is (station ID, city name, start date, number of days).
SERIES = [
    ("001", "Hub", datetime(2009, 10, 1), 170),
    ("002", "Hub", datetime(2008, 11, 1), 830),
    ("003", 'Old "Port", East', datetime(2009, 10, 20), 120),
    ("004", "Zül", datetime(2009, 11, 1), 100),
    ("005", " ÉVA", datetime(2009, 9, 1), 180),
    ("006", "Hub", datetime(2009, 12, 20), 30),
    ("007", "Far", datetime(2009, 12, 1), 60),
    ("008", "", datetime(2009, 11, 10), 90),
    ("X09", " Two\r\nLines ", datetime(2009, 11, 10), 90),
    ("010", "Stuck", datetime(2009, 10, 10), 130),
    ("011", "Late", datetime(2010, 1, 1), 50),
    ("012", "Lost", datetime(2009, 6, 1), 40),
    ("013", None, datetime(2009, 12, 10), 200),
    ("099", "Unlisted", datetime(2009, 12, 31, 23, 59, 59, 999999), 1),
]

LINES = [
    "station_id,city_name,iso3,latitude,longitude",
    "",
    "001,Hub,AAA,50.5,10.5",
    "001,Hub,,,",
    '004,Zül,CCC,"-17.5",-180',
    '0020,"New, ""Town""", aaa ,90,180.000',
    '"",Nameless,AAA,1,1',
    '021,"Open,AAA,1,1',
    '022,Mid"dle,AAA,1,1',
    '023,"Shut"x,AAA,1,1',
    "024,Short,AAA,1",
    "025,Long,AAA,1,1,",
    "026,Power,AAA,1e1,1",
    "027,Point,AAA,1.,1",
    "028,Plus,AAA,,+1",
    "029,Digits,AAA,١,1",
    "030,Break,AAA,1,1\n",
    "031,High,AAA,90.0001,",
    "032,Wide,AAA,,-180.5",
    "033,Both,AAA,91,x",
    '034,"' + 'ab""' * 5000 + '",AAA,-0,0',
    " ",
]


def _make_reading(
    rng: random.Random, station: str, city: str | None, date: datetime
) -> tuple:
    seasonal_temp = -8 * math.cos(date.timetuple().tm_yday / 58.1)
    min_temp = 7.9 if city == "Stuck" else round(seasonal_temp + rng.gauss(0, 1.5), 1)
    values = [
        SEASONS[date.month % 12 // 3],
        min_temp,
        round(min_temp + 4, 1),
        round(min_temp + 9, 1),
    ]
    if rng.random() < 0.08:
        values[rng.randrange(4)] = None
    elif rng.random() < 0.01 and city != "Stuck":
        values[rng.randrange(1, 4)] = rng.choice([-99.9, 99.9])
    elif rng.random() < 0.01:
        values[0] = rng.choice(["winter", "Fall", ""])
    return (station, city, date, *values)


def _generate_weather(rng: random.Random) -> list[tuple]:
    rows = []
    for station, city, start, n_days in SERIES:
        for offset in range(n_days):
            day = start + timedelta(days=offset)
            if offset and rng.random() < 0.06:
                continue
            hours = [rng.randrange(24) for _ in range(6)] if station == "001" else [0]
            hours += [0] * (rng.random() < 0.05)
            rows += [
                _make_reading(rng, station, city, day + timedelta(hours=h))
                for h in hours
            ]
    rows += rng.sample(rows, 60)
    rows += [("001", "Hub", datetime(2009, 12, 24, 12), "Winter", -3.0, 0.0, 2.0)] * 400
    rows += [(*row[:2], None, *row[3:]) for row in rng.sample(rows, 200)]
    rng.shuffle(rows)
    return rows


def _generate_feed(rng: random.Random, weather: list[tuple]) -> list[tuple]:
    reading_keys = [row[:3] for row in rng.sample(weather, 50)]
    reading_keys.append(("001", "Hub", datetime(2009, 12, 24, 12)))
    reading_keys += [
        (station, city, datetime(2013, 1, 25) + timedelta(days=day, hours=hour))
        for station, city in [
            ("001", "Hub"),
            ("002", "Hub"),
            ("008", ""),
            ("777", "New"),
        ]
        for day in range(26)
        for hour in ([0, 9, 18] if station == "001" else [0])
        if rng.random() < 0.7
    ]
    reports = []
    for station, city, date in reading_keys:
        for _ in range(rng.choice([1, 1, 2, 3])):
            hours = rng.choice([20, 36, 36, 90])
            microseconds = rng.randrange(2)
            delay = timedelta(hours=hours, microseconds=microseconds)
            received_at = max(date or datetime.min, datetime(2013, 1, 20)) + delay
            values = _make_reading(rng, station, city, date or received_at)[3:]
            reports.append(
                (received_at, rng.random() < 0.15, station, city, date, *values)
            )
    reports.append(
        (datetime(2013, 3, 9), True, *SERIES[-1][:3], None, None, None, None)
    )
    rng.shuffle(reports)
    rows = [(report_id, *report) for report_id, report in enumerate(reports)]
    rows += rng.sample(rows, 40) + rows[:1] * 160
    rng.shuffle(rows)
    return rows


def _generate_reanalysis(rng: random.Random) -> list[tuple]:
    def sample_value(mean: float) -> float | None:
        return None if rng.random() < 0.1 else rng.gauss(mean, 5)

    rows = [
        (
            datetime(2009, 12, 1) + timedelta(hours=hours),
            *point,
            *map(sample_value, (1010, 80, 0, 0)),
        )
        for point in [(50.0, 10.0), (-17.5, -180.0), (90.0, 0.0), (None, 0.0)]
        for hours in rng.choices(range(0, 1200, 12), k=100)
    ]
    return [*rows, *rows[:20], (None, 50.0, 10.0, 990.0, 101.0, 0.0, 0.0)]
