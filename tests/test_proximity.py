"""Tests comparing neighbour counts with brute force, using thresholds low enough to split grid cells."""

import math
import random
from itertools import permutations

import pytest

from starsift.operators import proximity
from starsift.operators.proximity import count_neighbours
from starsift.operators.reshape import union_all
from tests.support import assert_rows_equal, create_df

PLACES_SCHEMA = "id string, latitude double, longitude double, labels array<string>"
DEGREES_PER_METRE = 360 / (2 * math.pi * 6_371_000)


def great_circle_distance(a: tuple, b: tuple) -> float:
    delta_lat = math.radians(b[1] - a[1])
    delta_lon = math.radians(b[2] - a[2])
    cos_lat_product = math.cos(math.radians(a[1])) * math.cos(math.radians(b[1]))
    half_chord = math.hypot(
        math.sin(delta_lat / 2), cos_lat_product**0.5 * math.sin(delta_lon / 2)
    )
    return 2 * 6_371_000 * math.asin(half_chord)


def brute_force_neighbours(places: list[tuple]) -> list[tuple]:
    distances_by_id = {place[0]: {} for place in places}
    for a, b in permutations(places, 2):
        if (
            a[0] != b[0]
            and set(a[3]) & set(b[3])
            and (metres := great_circle_distance(a, b)) <= 500
        ):
            distances_by_id[a[0]][b[0]] = min(
                metres, distances_by_id[a[0]].get(b[0], metres)
            )
    return [
        (place_id, len(distances), min(distances.values(), default=None))
        for place_id, distances in distances_by_id.items()
    ]


def crowd(
    name: str, size: int, latitude: float, longitude: float, jitter_metres: float
) -> list[tuple]:
    rng = random.Random(name)
    return [
        (
            f"{name}{i}",
            latitude + rng.uniform(-jitter_metres, jitter_metres) * DEGREES_PER_METRE,
            (
                longitude
                + rng.uniform(-jitter_metres, jitter_metres) * DEGREES_PER_METRE
                + 180
            )
            % 360
            - 180,
            rng.sample("abc", rng.randint(0, 3)),
        )
        for i in range(size)
    ]


@pytest.mark.parametrize("small_cell", [3, 1000])
def test_neighbour_counts_match_brute_force_across_densities(spark, small_cell):
    places = [
        *crowd("town", 500, 40.0, -75.0, 450),
        *crowd("mall", 80, 40.001, -75.0, 20),
        *crowd("tower", 60, 40.0, -75.002, 0),
        *crowd("date line", 40, 10.0, 180.0, 300),
        *crowd("village", 30, -33.0, 20.0, 3000),
        *(
            (f"pole{n}", 90 - n * 40 * DEGREES_PER_METRE, n * 35.0 - 175, ["a"])
            for n in range(10)
        ),
    ]
    secondary_places = [
        (f"town{n}", *place[1:])
        for n, place in enumerate(crowd("x", 40, 40.0, -75.002, 0))
    ]
    same_id_places = [
        ("van", *place[1:]) for place in crowd("van", 60, 40.002, -75.0, 100)
    ]
    places += secondary_places + same_id_places + places[:20]
    actual_df = count_neighbours(
        create_df(spark, PLACES_SCHEMA, places), 500, small_cell
    )
    assert_rows_equal(actual_df, brute_force_neighbours(places))


def test_radius_boundary_is_exact(spark):
    places = [
        ("centre", 0.0, 0.0, ["a"]),
        ("just in", 499.99999 * DEGREES_PER_METRE, 0.0, ["a"]),
        ("just out", -500.00001 * DEGREES_PER_METRE, 0.0, ["a"]),
    ]
    actual_df = count_neighbours(create_df(spark, PLACES_SCHEMA, places), 500)
    assert_rows_equal(
        actual_df,
        [("centre", 1, 499.99999), ("just in", 1, 499.99999), ("just out", 0, None)],
    )


@pytest.fixture
def compared(monkeypatch) -> list:
    """Capture the pairs returned by `_compare_points`, as one DataFrame per grid level."""
    compare_points = proximity._compare_points
    pairs_by_level = []

    def compare_points_spy(*args):
        pairs_by_level.append(compare_points(*args))
        return pairs_by_level[-1]

    monkeypatch.setattr(proximity, "_compare_points", compare_points_spy)
    return pairs_by_level


def test_secondary_locations_of_ids_from_different_towns_avoid_all_pairs_comparison(
    spark, compared
):
    town_places = crowd("north", 850, 42.0, -75.0, 0) + crowd(
        "south", 850, 38.0, -75.0, 0
    )
    cluster_member_ids = [
        f"{origin}{n}" for n in range(280) for origin in ("north", "south", "local")
    ]
    id_place_pairs = zip(
        cluster_member_ids, crowd("stall", len(cluster_member_ids), 40.0, -75.0, 60)
    )
    cluster_places = [(place_id, *place[1:]) for place_id, place in id_place_pairs]
    places = [(*place[:3], ["a"]) for place in town_places + cluster_places]
    assert_rows_equal(
        count_neighbours(create_df(spark, PLACES_SCHEMA, places), 500, 2),
        brute_force_neighbours(places),
    )
    cluster_pair_count = (
        union_all(compared).filter("other IS NOT NULL AND found > 0").count()
    )
    assert cluster_pair_count < len(cluster_places) * 560 / 2


def test_clustered_ids_with_two_locations_avoid_all_pairs_comparison(spark, compared):
    first_cluster = crowd("shop", 600, 40.0, -75.0, 60)
    second_cluster = crowd("stall", 600, 41.0, -75.0, 60)
    places = [
        (str(n % 600), *place[1:3], ["a"])
        for n, place in enumerate(first_cluster + second_cluster)
    ]
    assert_rows_equal(
        count_neighbours(create_df(spark, PLACES_SCHEMA, places), 500, 4),
        brute_force_neighbours(places),
    )
    secondary_pair_count, total_pair_count = (
        union_all(compared).selectExpr("count(other)", "count(*)").first()
    )
    assert (
        secondary_pair_count < 1.2 * (total_pair_count - secondary_pair_count)
        and total_pair_count < len(places) * 600 / 3
    )
