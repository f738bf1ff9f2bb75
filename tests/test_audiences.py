"""Tests for audience overlap and prior friend ratings with heavily skewed user activity."""

import random
from datetime import date

import pytest

from starsift.analytics.audiences import ratings_after_friends
from starsift.operators.overlap import find_most_similar_sets
from tests.support import assert_rows_equal, create_df, table


def create_memberships_df(spark, sets: dict[str, set[str]]):
    pairs = [(name, member) for name, members in sets.items() for member in members]
    return create_df(spark, "set string, member string", pairs + pairs[:5])


def brute_force_overlaps(sets: dict[str, set[str]], count: int) -> list[tuple]:
    rows = []
    for name, members in sets.items():
        scored = sorted(
            (
                -len(members & other_members) / len(members | other_members),
                other,
                len(members & other_members),
            )
            for other, other_members in sets.items()
            if other != name and len(members & other_members) >= 2
        )
        top_matches = enumerate(scored[:count], 1)
        rows += [
            (name, rank, other, shared, -score)
            for rank, (score, other, shared) in top_matches
        ]
    return rows


@pytest.mark.parametrize(
    "block_sets", [2, 25], ids=["more busy members than bits", "a few busy"]
)
def test_similar_sets_match_brute_force(spark, block_sets):
    rng = random.Random(3)
    probabilities = {f"m{n}": 0.7 if n < 4 else 0.04 for n in range(100)}
    sets = {
        f"s{n}": {m for m, p in probabilities.items() if rng.random() < p}
        for n in range(150)
    }
    result_df = find_most_similar_sets(
        create_memberships_df(spark, sets), 3, 2, block_sets
    )
    assert_rows_equal(result_df, brute_force_overlaps(sets, 3))


def test_members_of_every_set_do_not_cause_pair_explosion(spark):
    names = [f"s{n:05}" for n in range(40_000)]
    sets = {name: {"robot", "crawler", f"owner of {name}"} for name in names}
    result_df = find_most_similar_sets(create_memberships_df(spark, sets), 1, 2)
    assert_rows_equal(
        result_df.groupBy("other", "shared", "similarity").count(),
        [(names[0], 2, 0.5, len(names) - 1), (names[1], 2, 0.5, 1)],
    )


def test_counts_only_listed_friends_ratings_from_earlier_days(spark):
    ratings = [
        ("Ann", "cafe", 1, 5.0),
        ("ann", "cafe", 1, 4.0),
        ("ann", "cafe", 9, 1.0),
        ("ann", "bar", 3, 3.0),
        ("ann", "gym", 1, 3.0),
        ("bo", "cafe", 2, 2.0),
        ("bo", "bar", 1, 1.0),
        ("cy", "cafe", 2, 3.0),
        ("di", "cafe", 3, 1.0),
    ]
    reviews = [
        {
            "user_id": user_id,
            "business_id": business_id,
            "date": f"2021-06-0{day}",
            "stars": stars,
        }
        for user_id, business_id, day, stars in ratings
    ]
    friend_lists = {"ann": "bo", "bo": "ANN, cy, ann", "di": "cy"}
    users = [
        {"user_id": user_id, "friends": friends}
        for user_id, friends in friend_lists.items()
    ]
    result_df = ratings_after_friends(
        table(spark, "reviews", reviews + reviews[:1]),
        table(spark, "user_profiles", users),
    )
    assert_rows_equal(
        result_df.filter(result_df.first_day > date(2021, 6, 1)).drop("first_day"),
        [
            ("ann", "bar", 3.0, 1, 1.0, None),
            ("bo", "cafe", 2.0, 1, 4.5, None),
            ("cy", "cafe", 3.0, 0, None, 4.5),
            ("di", "cafe", 1.0, 1, 3.0, 3.25),
        ],
    )
