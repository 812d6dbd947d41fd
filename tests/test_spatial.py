"""Spatial search vs. brute-force tests on dense clusters, chains, the date line and a pole."""

import random
from datetime import date, datetime

import pytest
from daypanel.operators.atmosphere import ATMOSPHERE_COLUMNS, add_previous_atmosphere
from daypanel.operators.components import connected_components
from daypanel.plans import sql
from daypanel.sources.storage import create_small_df
from tests.support import collect_tuples, write_tables


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    rng = random.Random(3)

    def generate_cluster(latitude, longitude, std_deg, count):
        return [
            (
                rng.gauss(latitude, std_deg),
                (rng.gauss(longitude, std_deg) + 180) % 360 - 180,
            )
            for _ in range(count)
        ]

    positions = (
        [(48.0, 11.0)] * 200
        + generate_cluster(48, 11, 0.01, 80)
        + generate_cluster(48, 11, 0.3, 120)
    )
    positions += generate_cluster(-17, 180, 0.4, 60)
    positions += [(rng.uniform(89.3, 90), rng.uniform(-180, 180)) for _ in range(50)]
    positions += [(0.0, step * 0.22) for step in range(60)]
    rng.shuffle(positions)
    cities = [
        (f"{i}", "Town", "AAA", *position) for i, position in enumerate(positions)
    ]
    return write_tables(tmp_path_factory.mktemp("crowded"), n_files=3, cities=cities)


def test_connected_components_labels_long_shuffled_chain_and_pair(spark):
    chain = random.Random(1).sample(range(10, 140), 130)
    edges_df = create_small_df(
        spark, [*zip(chain, chain[1:]), (2, 1), (5, 5)], "a long, b long"
    )
    assert collect_tuples(connected_components(edges_df)) == [
        (2, 1),
        *((node, 10) for node in range(11, 140)),
    ]


def test_atmosphere_features_use_nearest_grid_point_on_previous_day(spark):
    fields = ", ".join(f"{name} double" for name in ATMOSPHERE_COLUMNS)
    # The grid values are synthetic.
    grid_df = create_small_df(
        spark,
        [
            (datetime(2010, 1, 1, 0), 10.0, 180.0, 1000.0, 50.0, 2.0, 1.0),
            (datetime(2010, 1, 1, 12), 10.0, 180.0, 1010.0, None, 4.0, -1.0),
            (datetime(2010, 1, 2, 0), 10.0, 180.0, 900.0, 10.0, 9.0, 9.0),
            (datetime(2010, 1, 1, 0), 12.5, 357.5, 990.0, 70.0, 0.0, 0.0),
            (None, None, None, 1.0, 1.0, 1.0, 1.0),
        ],
        f"date timestamp_ntz, grid_lat double, grid_lon double, {fields}",
    )
    locations = [
        ("east", 11.0, 179.0),
        ("west", 9.0, -179.0),
        ("calm", 12.0, -2.0),
        ("far", 0.0, 0.0),
    ]
    daily_df = create_small_df(
        spark,
        [(*location, date(2010, 1, 2)) for location in locations],
        "name string, latitude double, longitude double, date date",
    )
    result_df = add_previous_atmosphere(daily_df, grid_df, step=2.5).drop(
        "latitude", "longitude", "date"
    )
    assert collect_tuples(result_df) == [
        ("calm", 990, 70, 0, None),
        ("east", 1005, 50, 3, 270),
        ("far", None, None, None, None),
        ("west", 1005, 50, 3, 270),
    ]
