"""Tests comparing the friend graph algorithms with pure Python reference implementations."""

from collections import Counter, defaultdict

import pytest

from starsift.analytics import friends, queries
from starsift.operators import graph
from starsift.session import session_settings
from starsift.sources.tables import read_table
from tests.support import assert_rows_equal, fetch_sql_rows, table


@pytest.fixture(
    params=["sample_tables", "awkward_tables", "cafe_tables", "empty_tables"]
)
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def load_friend_graph(tables_dir: str) -> tuple[list[str], list[tuple[str, str]]]:
    users_sql = (
        "SELECT DISTINCT lower(user_id) FROM user_profiles WHERE user_id IS NOT NULL"
    )
    edges_sql = "-- uses: friend_links\nSELECT user_id, friend_id FROM friend_links WHERE is_known"
    return sorted(
        user for (user,) in fetch_sql_rows(users_sql, tables_dir)
    ), fetch_sql_rows(edges_sql, tables_dir)


def find_connected_components(
    users: list[str], edges: list[tuple[str, str]]
) -> dict[str, str]:
    neighbours = defaultdict(list)
    component_by_user = {}
    for src, dst in edges:
        neighbours[src].append(dst)
        neighbours[dst].append(src)
    for root in users:
        stack = [root]
        while stack:
            if (user := stack.pop()) not in component_by_user:
                component_by_user[user] = root
                stack += neighbours[user]
    return component_by_user


def modularity(
    directed_edges: list[tuple[str, str]], community_by_user: dict[str, str]
) -> float:
    edges = {tuple(sorted(edge)) for edge in directed_edges}
    internal_edge_count = sum(
        community_by_user[a] == community_by_user[b] for a, b in edges
    )
    degrees = Counter(community_by_user[user] for edge in edges for user in edge)
    return internal_edge_count / len(edges) - sum(
        (d / (2 * len(edges))) ** 2 for d in degrees.values()
    )


def test_components_match_depth_first_search(spark, tables):
    component_by_user = find_connected_components(*load_friend_graph(tables))
    sizes = Counter(component_by_user.values())
    expected = [(user, root, sizes[root]) for user, root in component_by_user.items()]
    assert_rows_equal(queries.friend_components(spark, tables), expected)


def test_long_chain_and_star_each_form_one_component(spark, spread_out):
    chain = [{"user_id": f"c{n:03}", "friends": f"c{n + 1:03}"} for n in range(300)]
    star = [{"user_id": f"s{n:03}", "friends": "S199"} for n in range(200)]
    result_df = friends.find_components(table(spark, "user_profiles", chain + star))
    assert_rows_equal(
        result_df.drop("user_id").distinct(), [("c000", 300), ("s000", 200)]
    )


def test_influence_matches_ten_pagerank_iterations(spark, tables):
    users, edges = load_friend_graph(tables)
    out_degree = Counter(src for src, _ in edges)
    in_degree = Counter(dst for _, dst in edges)
    scores = {user: 1 / len(users) for user in users}
    for _ in range(10):
        dangling_mass = sum(
            score for user, score in scores.items() if not out_degree[user]
        )
        contributions = {user: dangling_mass / len(users) for user in users}
        for src, dst in edges:
            contributions[dst] += scores[src] / out_degree[src]
        scores = {
            user: 0.15 / len(users) + 0.85 * contributions[user] for user in users
        }
    expected = [(user, scores[user], in_degree[user]) for user in users]
    assert_rows_equal(queries.friend_influence_rank(spark, tables), expected)


def test_communities_subdivide_connected_components(spark, tables):
    users, edges = load_friend_graph(tables)
    component_by_user = find_connected_components(users, edges)
    rows = queries.friend_communities(spark, tables).collect()
    members = defaultdict(list)
    for row in rows:
        members[row.community_id].append(row.user_id)
    assert sorted(row.user_id for row in rows) == users
    for user, community_id, size in rows:
        assert (community_id, size) == (
            min(members[community_id]),
            len(members[community_id]),
        )
        assert component_by_user[user] == component_by_user[community_id]


def test_communities_have_high_modularity(spark, sized_tables):
    result_df = queries.friend_communities(spark, sized_tables).select(
        "user_id", "community_id"
    )
    assert (
        modularity(load_friend_graph(sized_tables)[1], dict(result_df.collect())) >= 0.5
    )


def test_communities_do_not_depend_on_partitioning(spark, spread_out, sample_tables):
    users = read_table(spark, sample_tables, "user_profiles")
    expected = friends.detect_communities(users).collect()
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert_rows_equal(friends.detect_communities(users.repartition(5)), expected)


def test_community_detection_adds_levels_while_modularity_improves(spark):
    nodes = spark.range(3000).toDF("node")
    ring_edges = nodes.selectExpr("node AS src", "(node + 1) % 3000 AS dst")
    community_by_node = dict(
        graph.communities(graph.Graph(nodes, ring_edges), sweeps=1).collect()
    )
    # Three single-sweep levels would leave communities of under ten nodes and modularity below 0.9.
    assert modularity(ring_edges.collect(), community_by_node) > 0.94
