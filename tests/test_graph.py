"""Test the graph algorithms against pure Python reference implementations."""

import random
from collections import Counter, defaultdict

import pytest

from forgepulse.graph import queries
from forgepulse.graph.communities import detect_communities
from forgepulse.graph.components import find_component_roots, connected_components
from forgepulse.graph.core import find_k_core
from forgepulse.graph.forks import resolve_fork_lineage
from forgepulse.graph.influence import compute_influence
from forgepulse.operators.skew import HOT_KEY_ROWS, detect_hot_keys
from forgepulse.schemas import INTEGER, record
from forgepulse.scratch import Snapshot, Workspace, materialize
from forgepulse.session import create_local_df, session_settings
from tests.builders import create_links_df
from tests.comparing import assert_rows_equal, collect_rows, run_sql

CONTRIBUTIONS = """
    SELECT DISTINCT actor.id AS user_id, repo.id AS repo_id
    FROM timeline_events
    WHERE type IN ('PushEvent', 'PullRequestEvent') AND repo_id IS NOT NULL AND user_id IS NOT NULL
      AND user_id NOT IN (
          SELECT actor.id FROM timeline_events
          WHERE actor.login LIKE '%[bot]' AND actor.id IS NOT NULL)
"""


def build_adjacency_map(links):
    neighbours = defaultdict(set)
    for user, repo in links:
        neighbours["user", user].add(("repo", repo))
        neighbours["repo", repo].add(("user", user))
    return dict(neighbours)


def reference_connected_components(links):
    neighbours, rows = build_adjacency_map(links), []
    while neighbours:
        members, frontier = set(), {next(iter(neighbours))}
        while frontier:
            members |= frontier
            frontier = {
                neighbour for node in frontier for neighbour in neighbours.pop(node)
            } - members
        users = [node_id for node_type, node_id in members if node_type == "user"]
        rows += [
            (*node, min(users), len(users), len(members) - len(users))
            for node in members
        ]
    return rows


def reference_k_core(links, min_degree):
    neighbours = build_adjacency_map(links)
    core_nodes = set(neighbours)
    while low_degree_nodes := {
        node for node in core_nodes if len(neighbours[node] & core_nodes) < min_degree
    }:
        core_nodes -= low_degree_nodes
    return [
        (*node, len(neighbours[node] & core_nodes), len(neighbours[node]))
        for node in core_nodes
    ]


def assert_influence(result_df, links, iterations):
    neighbours = build_adjacency_map(links)
    scores = dict.fromkeys(neighbours, 1.0)
    for _ in range(iterations):
        scores = {
            node: 0.15
            + 0.85
            * sum(
                scores[neighbour] / len(neighbours[neighbour]) for neighbour in adjacent
            )
            for node, adjacent in neighbours.items()
        }
    rows = collect_rows(result_df)
    assert_rows_equal(
        [row[:3] for row in rows], [(*node, len(neighbours[node])) for node in scores]
    )
    assert {row[:2]: row[3] for row in rows} == pytest.approx(scores, rel=1e-9)


def modularity(links, membership):
    community_pairs = [
        (membership["user", user], membership["repo", repo]) for user, repo in links
    ]
    volumes = Counter(community for pair in community_pairs for community in pair)
    expected_fraction = sum(
        (volume / (2 * len(community_pairs))) ** 2 for volume in volumes.values()
    )
    return (
        sum(src == dst for src, dst in community_pairs) / len(community_pairs)
        - expected_fraction
    )


def test_components_match_reference(spark, any_data):
    expected = reference_connected_components(run_sql(any_data, CONTRIBUTIONS))
    assert_rows_equal(queries.collaboration_components(spark, any_data), expected)


@pytest.mark.parametrize("batches_per_block", [1, 1_000])
def test_components_of_long_chain_and_star(spark, batches_per_block):
    chain = [(node_id, node_id + step) for node_id in range(3_000) for step in (0, 1)]
    links = [*chain, *[(user, -1) for user in range(5_000, 6_000)], (-7, -7)]
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}
    ):
        result_df = connected_components(
            create_links_df(spark, links), batches_per_block
        )
    assert_rows_equal(result_df, reference_connected_components(links))


def test_each_component_has_one_distinct_root(spark):
    pairs = [(1, 2), (3, 2), (4, 4), (6, 5), (5, 6)]
    edges_df = create_local_df(spark, pairs, record(vertex=INTEGER, neighbour=INTEGER))
    members = defaultdict(set)
    with Workspace() as workspace:
        for vertex, root in collect_rows(
            find_component_roots(edges_df, workspace), "vertex", "root"
        ):
            members[root].add(vertex)
    assert sorted(members.values(), key=min) == [{1, 2, 3}, {4}, {5, 6}]


def test_k_core_matches_reference(spark, any_data):
    expected = reference_k_core(run_sql(any_data, CONTRIBUTIONS), 3)
    assert_rows_equal(queries.collaboration_core(spark, any_data), expected)


def test_k_core_iteratively_prunes_dangling_chain(spark):
    cycle = [(user, repo) for user in (-1, -2) for repo in (0, -1)]
    links = cycle + [
        (node_id, node_id + step) for node_id in range(8) for step in (0, 1)
    ]
    assert_rows_equal(
        find_k_core(create_links_df(spark, links), min_links=2),
        reference_k_core(links, 2),
    )


@pytest.mark.parametrize(
    ("ladders", "rungs", "batch_rows"), [(1, 1_000, 10_000), (10, 100, 3_000)]
)
def test_k_core_prunes_long_ladder_graphs_in_few_iterations(
    spark, monkeypatch, ladders, rungs, batch_rows
):
    links = [(user, repo) for user in range(-20, 0) for repo in range(-20, 0)]
    ids = random.Random(1).sample(range(10**6), ladders * rungs)
    for start in range(0, len(ids), rungs):
        ladder = ids[start : start + rungs]
        for prev_id, node_id in zip([-1, *ladder], ladder):
            links += [(node_id, node_id), (node_id, prev_id), (prev_id, node_id)]

    snapshot_columns = []
    original_followed_by = Snapshot.followed_by

    def spy_followed_by(snapshot, df):
        snapshot_columns.append(df.columns)
        return original_followed_by(snapshot, df)

    monkeypatch.setattr(Snapshot, "followed_by", spy_followed_by)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)}
    ):
        result_df = find_k_core(create_links_df(spark, links), batches_per_block=1)
    assert_rows_equal(result_df, reference_k_core(links, 3))
    assert sum("core_links" in columns for columns in snapshot_columns) <= 6


def test_influence_matches_reference(spark, any_data):
    result_df = queries.collaboration_influence(spark, any_data)
    assert_influence(result_df, run_sql(any_data, CONTRIBUTIONS), 20)


@pytest.mark.parametrize("iterations", [0, 1, 2, 7])
def test_influence_matches_reference_across_iteration_counts(spark, iterations):
    links = [(1, 1), (1, 2), (1, 3), (2, 3), (3, 3), (3, 4), (9, 9)]
    assert_influence(
        compute_influence(create_links_df(spark, links), iterations), links, iterations
    )


def test_influence_and_k_core_handle_skewed_repo_id(spark):
    user_ids = range(2 * HOT_KEY_ROWS)
    links = [(user, -1) for user in user_ids] + [
        (user, user % 7) for user in user_ids[::100]
    ]
    links_df = materialize(create_links_df(spark, links))
    assert detect_hot_keys(links_df, "repo_id") is not None
    assert_influence(compute_influence(links_df, 3), links, 3)
    assert_rows_equal(find_k_core(links_df, min_links=2), reference_k_core(links, 2))


def test_fork_lineage_handles_long_chain_and_cycles(spark):
    chain = [(repo_id, repo_id - 1) for repo_id in range(1, 301)]
    cycles = [
        (1001, 1002),
        (1002, 1001),
        (1003, 1001),
        (2001, 2002),
        (2002, 2003),
        (2003, 2001),
    ]
    parents_df = create_local_df(
        spark, chain + cycles, record(repo_id=INTEGER, parent_id=INTEGER)
    )
    expected = [(fork, parent, 0, fork, 300) for fork, parent in chain]
    assert_rows_equal(
        resolve_fork_lineage(parents_df),
        expected + [(*pair, None, None, None) for pair in cycles],
    )


def test_detects_communities_despite_shared_hub_repo(spark):
    rng = random.Random(1)
    links = {
        (user, user // 100 * 100 + repo)
        for user in (team * 100 + member for team in range(8) for member in range(15))
        for repo in rng.sample(range(8), 4)
    }
    links |= {(user, -1) for user, _ in links if user % 3 == 0}
    result_df = detect_communities(create_links_df(spark, links))
    teams_df = result_df.filter("node_id >= 0").selectExpr(
        "node_id div 100 * 100", "community_id"
    )
    assert_rows_equal(
        teams_df.distinct(), [(team * 100, team * 100) for team in range(8)]
    )
    assert_rows_equal(
        detect_communities(create_links_df(spark, links).repartition(5)), result_df
    )


def test_communities_are_connected_with_high_modularity(spark, sample_data):
    links = run_sql(sample_data, CONTRIBUTIONS)
    rows = collect_rows(queries.developer_communities(spark, sample_data))
    membership = {row[:2]: row[2] for row in rows}
    internal_links = [
        link
        for link in links
        if membership["user", link[0]] == membership["repo", link[1]]
    ]
    assert_rows_equal(rows, reference_connected_components(internal_links))
    assert modularity(links, membership) > 0.84


def test_empty_graph_has_no_communities(spark, empty_data):
    assert queries.developer_communities(spark, empty_data).isEmpty()
