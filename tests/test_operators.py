import random
import re
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from forgepulse.operators import activity, overlap, skew
from forgepulse.operators.overlap import (
    find_similar_repos,
    find_similar_repos_with_scratch,
)
from forgepulse.operators.ranking import exact_median, with_global_position
from forgepulse.operators.skew import (
    broadcast_if_small,
    detect_hot_keys,
    skew_aware_join,
    split_hot_keys,
)
from forgepulse.scratch import Workspace
from forgepulse.session import session_settings
from tests.builders import april, event, create_links_df, timeline
from tests.comparing import assert_rows_equal, get_physical_plan, collect_rows


def test_active_users_handles_nulls_duplicates_and_changed_logins(spark):
    events = [
        event("2022-04-01 00:00"),
        event("2022-04-01 23:59:59", public=False),
        event("2022-04-01 23:59:59"),
        event(login="User1"),
        event("2022-04-02 00:00", user=3_000_000_000),
        event(kind=None, actor=None),
        event(None),
    ]
    assert_rows_equal(
        activity.active_users(activity.general_activity(timeline(spark, events))),
        [
            (april(1), 1, "user1", None, "PushEvent", 3),
            (april(1), 1, "User1", None, "PushEvent", 1),
            (april(2), 3_000_000_000, "user3000000000", None, "PushEvent", 1),
            (april(1), None, None, None, None, 1),
            (None, 1, "user1", None, "PushEvent", 1),
        ],
    )


@pytest.mark.parametrize(
    ("limits", "users"),
    [
        ({}, {1, 2, 3, 4, 5}),
        ({"start": april(2)}, {2, 3, 4}),
        ({"end": april(2)}, {1, 2, 3}),
        ({"start": april(2), "end": april(2), "event_types": ["PushEvent"]}, {2}),
        ({"event_types": []}, set()),
    ],
)
def test_each_filter_is_optional_and_inclusive(spark, limits, users):
    events = [
        event("2022-04-01 23:59:59.999999", user=1),
        event("2022-04-02 00:00", user=2),
        event("2022-04-02 23:59:59.999999", "pushevent", user=3),
        event("2022-04-03 00:00", user=4),
        event(None, None, user=5),
    ]
    filtered_df = activity.filter_activity(
        activity.general_activity(timeline(spark, events)), **limits
    )
    assert {user for (user,) in collect_rows(filtered_df, "user.id")} == users


def test_custom_sql_can_access_nested_fields(spark):
    activity_df = activity.general_activity(
        timeline(spark, [event(repo=4), event(repo=5)])
    )
    result = activity.sql_over_activity(
        activity_df, "SELECT sum(repo.id), '{x}' FROM gen_activity"
    )
    assert collect_rows(result) == [(9, "{x}")]


def test_global_positions_are_consecutive_across_partitions(spark):
    df = spark.range(5_000, numPartitions=3).withColumn("tie", F.col("id") % 3)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        ranked_df = with_global_position(df, [F.desc("tie"), "id"])
    expected = sorted(range(5_000), key=lambda row_id: (-(row_id % 3), row_id))
    assert_rows_equal(
        ranked_df.select("position", "id"), list(enumerate(expected, start=1))
    )


@pytest.mark.parametrize("bin_width", [0.25, 7, 10_000])
def test_medians_are_exact_for_any_bin_width(spark, bin_width):
    rng = random.Random(1)
    groups = {
        size: [rng.randrange(-20, 60) / 2 for _ in range(size)]
        for size in (*range(1, 30), 900)
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    df = spark.createDataFrame([*rows, (0, None)], "key long, value double")
    expected = [(key, statistics.median(values)) for key, values in groups.items()]
    assert_rows_equal(exact_median(df, ["key"], "value", bin_width), expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_skew_aware_join_splits_hot_key_between_aggregations(spark, how):
    fact_df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )
    lookup_df = fact_df.groupBy("key").count().filter("key % 5 > 0 OR count > 1")

    def sum_by_key(joined_df):
        return joined_df.groupBy("key").sum()

    expected = collect_rows(sum_by_key(fact_df.join(lookup_df, "key", how)))
    large_table_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with session_settings(spark, large_table_conf):
        result = sum_by_key(skew_aware_join(fact_df, lookup_df, "key", how))
        assert_rows_equal(result.collect(), expected)
        assert "skew=true" in get_physical_plan(result)


def test_fixed_partition_join_spreads_hot_keys_without_shuffling_a_hash_column(spark):
    fact_df = spark.range(3_000).selectExpr(
        "if(id % 3 > 0, -1, nullif(id, 6)) AS key", "id"
    )
    lookup_df = spark.range(-2, 4_000).selectExpr(
        "floor(id / 2) AS key", "id AS detail"
    )
    result = skew_aware_join(
        fact_df, lookup_df, "key", "left", hot=F.col("key") == -1, tasks=11
    )
    assert not re.search(r"\bhash\(key#\w+, 42\)", get_physical_plan(result))
    assert_rows_equal(result, fact_df.join(lookup_df, "key", "left"))
    partition_sizes = [
        count for _, count in result.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        len(partition_sizes) == 11
        and max(partition_sizes) < result.filter("key = -1").count() / 2
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_hash_join_matches_plain_join_on_null_and_duplicate_keys(spark, how):
    fact_df = spark.range(300).selectExpr("nullif(id div 3, 6) AS key", "id")
    lookup_df = spark.range(150).selectExpr(
        "nullif(id div 2, 9) AS key", "id AS detail"
    )
    result = skew_aware_join(fact_df, lookup_df, "key", how, tasks=11, hashed=True)
    assert not re.search("Sort|Broadcast|_salt", get_physical_plan(result))
    assert_rows_equal(result, fact_df.join(lookup_df, "key", how))


def test_hash_join_requires_task_count_and_rejects_hot_keys(spark):
    for options in ({}, {"tasks": 2, "hot": F.col("id") == 0}):
        with pytest.raises(ValueError, match="a hashed lookup"):
            skew_aware_join(
                spark.range(1), spark.range(1), "id", hashed=True, **options
            )


def test_skew_aware_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="id has two types"):
        skew_aware_join(
            spark.range(1), spark.range(1).selectExpr("int(id) AS id"), "id"
        )


def brute_force_similar_repos(links, top):
    users_by_repo = defaultdict(set)
    for user, repo in links:
        users_by_repo[repo].add(user)
    for repo, users in users_by_repo.items():
        matches = sorted(
            (
                -len(users & other_users) / len(users | other_users),
                other_repo,
                len(users & other_users),
            )
            for other_repo, other_users in users_by_repo.items()
            if other_repo != repo and len(users & other_users) >= 2
        )
        for position, (neg_jaccard, other_repo, shared_count) in enumerate(
            matches[:top], start=1
        ):
            yield repo, position, other_repo, shared_count, -neg_jaccard


@pytest.mark.parametrize("max_reach", [0, 4, 20, 1_000])
def test_similar_repos_are_exact_for_any_user_degree_threshold(spark, max_reach):
    rng = random.Random(max_reach)
    user_degrees = [120, 100, 60, 30, *rng.choices(range(1, 16), k=50)]
    links = {
        (user, repo)
        for user, degree in enumerate(user_degrees)
        for repo in rng.sample(range(120), degree)
    }
    result = find_similar_repos(
        create_links_df(spark, links), 3, max_reach, classes_per_block=25
    )
    assert_rows_equal(result, list(brute_force_similar_repos(links, top=3)))


@pytest.mark.parametrize("max_reach", [8, 200])
@pytest.mark.parametrize(
    ("crowded_size", "max_crowded"), [(0, 1_000), (12, 1_000), (12, 2)]
)
def test_similar_repos_are_exact_for_any_hot_repo_threshold(
    spark, monkeypatch, max_reach, crowded_size, max_crowded
):
    monkeypatch.setattr(overlap, "CROWDED_SIZE", crowded_size)
    monkeypatch.setattr(overlap, "MAX_CROWDED", max_crowded)
    rng = random.Random(0)
    repos = rng.sample(range(-30, 30), 60)
    weights = [1 / rank for rank in range(1, 61)]
    links = {
        (user, repo)
        for user in range(90)
        for repo in rng.choices(repos, weights, k=rng.randint(1, 16))
    }
    result = find_similar_repos(create_links_df(spark, links), 3, max_reach)
    assert_rows_equal(result, list(brute_force_similar_repos(links, top=3)))


def test_pair_counting_and_size_join_reuse_partitions_scaled_to_pair_count(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 20)
    num_users = 2 * spark.sparkContext.defaultParallelism
    links = {(user, user + offset) for user in range(num_users) for offset in range(4)}
    with Workspace() as workspace:
        plan = get_physical_plan(
            find_similar_repos_with_scratch(
                workspace, create_links_df(spark, links), top=3
            )
        )
    after_explode, before_explode = plan.split("Generate explode(later_repos")
    assert "Broadcast" not in plan
    assert after_explode.count("Exchange") == 2
    assert re.search(
        rf"Exchange hashpartitioning\(repo_id#\w+, {num_users}\)", before_explode
    )


def test_repo_sizes_are_shuffled_once_for_both_sides_of_a_pair(spark):
    links = {
        (user, repo) for user in range(150) for repo in (-1, user // 3, 100 + user // 5)
    }
    with Workspace() as workspace:
        result = find_similar_repos_with_scratch(
            workspace, create_links_df(spark, links), top=3
        )
        assert_rows_equal(
            result.collect(), list(brute_force_similar_repos(links, top=3))
        )
        plan = get_physical_plan(result)
    assert re.search(r"ReusedExchange \[repo_id#\w+, size#\w+\]", plan)
    assert "SortMergeJoin" not in plan


def test_matches_with_hot_repos_are_colocated_before_final_shuffle(spark, monkeypatch):
    links = {(user, repo) for user in range(150) for repo in (*range(-8, 0), user // 3)}
    monkeypatch.setattr(
        overlap,
        "_best",
        lambda matches, top: matches.withColumn("task", F.spark_partition_id()),
    )
    matches = find_similar_repos(create_links_df(spark, links), top=3).filter(
        "repo_id >= 0"
    )
    assert_rows_equal(
        matches.groupBy("repo_id", "task", "size", "related_size").count().drop("task"),
        [(repo, 3, 150, 8) for repo in range(50)],
    )


def test_high_degree_users_count_only_toward_their_own_hot_repos(spark):
    links = {(user, repo) for user in range(150) for repo in (-2, -1, 999, user // 3)}
    links |= {(-1, repo) for repo in (-2, 999, *range(20))} | {
        (-2, repo) for repo in range(10, 60)
    }
    result = find_similar_repos(create_links_df(spark, links), top=60, max_reach=4)
    assert_rows_equal(result, list(brute_force_similar_repos(links, top=60)))


def test_repos_shared_by_all_users_do_not_skew_partitions(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 5_000)
    links_df = spark.range(4_000).selectExpr(
        "id AS user_id", "explode(array(-1, 9999, id div 2)) AS repo_id"
    )
    max_partition_shares = []

    def with_skew_tracking(transform):
        def record_and_run(df, *args):
            partition_sizes = [
                count
                for _, count in df.groupBy(F.spark_partition_id()).count().collect()
            ]
            max_partition_shares.append(max(partition_sizes) / sum(partition_sizes))
            return transform(df, *args)

        return record_and_run

    for name in ("_count_pairs", "_best"):
        monkeypatch.setattr(overlap, name, with_skew_tracking(getattr(overlap, name)))
    result = find_similar_repos(links_df, top=1)
    assert len(max_partition_shares) == 3 and max(max_partition_shares) < 0.3
    assert_rows_equal(
        result.groupBy("related_repo_id", "shared_users").count(),
        [(-1, 2, 2_000), (-1, 4_000, 1), (9999, 4_000, 1)],
    )


def test_links_are_scanned_once_each_for_user_degrees_repo_sizes_and_pairs(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    links = {(user, user + offset) for user in range(20) for offset in range(4)}
    links_df = create_links_df(spark, links)
    result = find_similar_repos(links_df.mapInArrow(count_rows, links_df.schema), top=3)
    assert_rows_equal(result, list(brute_force_similar_repos(links, top=3)))
    assert rows_read.value == 3 * len(links)


def test_users_linked_to_all_repos_do_not_cause_quadratic_work(spark):
    """Three users link to every repository; 30,000 others each link to a disjoint group of three."""
    num_repos = 90_000
    links_df = spark.range(num_repos).selectExpr(
        "explode(array(-1, -2, -3, id div 3)) AS user_id", "id AS repo_id"
    )
    matches = find_similar_repos(links_df, top=3, max_reach=2)
    is_same_group = F.expr("repo_id div 3 = related_repo_id div 3")
    out_of_group_repo = F.when(~is_same_group, F.col("related_repo_id"))
    assert_rows_equal(
        matches.groupBy("position", "shared_users", out_of_group_repo).count(),
        [
            (1, 4, None, num_repos),
            (2, 4, None, num_repos),
            (3, 3, 0, num_repos - 3),
            (3, 3, 3, 3),
        ],
    )


def test_pairs_are_not_materialized_for_high_degree_users_with_low_overlap(spark):
    class CountingWorkspace(Workspace):
        rows = 0

        def store(self, df):
            stored_df = super().store(df)
            self.rows += stored_df.count()
            return stored_df

    for degree in (300, 600, 1_200):
        rng, repos = random.Random(degree), range(10 * degree)
        links = {
            (user, repo) for user in range(60) for repo in rng.sample(repos, degree)
        }
        with CountingWorkspace() as workspace:
            matches = workspace.store(
                find_similar_repos_with_scratch(
                    workspace, create_links_df(spark, links), top=5
                )
            )
            assert workspace.rows < 4.5 * len(links)
            if degree == 300:
                assert_rows_equal(
                    matches, list(brute_force_similar_repos(links, top=5))
                )


def test_broadcasts_only_tables_within_row_limit(spark):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for max_rows in (9, 10):
            joined_df = spark.range(99).join(
                broadcast_if_small(spark.range(10), max_rows), "id"
            )
            assert ("Broadcast" in get_physical_plan(joined_df)) == (max_rows == 10)


def test_split_hot_keys_routes_only_hot_keys_to_skew_branch(spark):
    df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, -1, nullif(id div 10, 5)) AS key"
    )

    def make_branch(name):
        return lambda branch_df: branch_df.agg(F.lit(name).alias("route"), F.count("*"))

    result = split_hot_keys(
        df, "key", make_branch("direct"), make_branch("divided"), hot_rows=1_000
    )
    assert_rows_equal(result, [("direct", 20_000), ("divided", 10_000)])


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salting_spreads_hot_keys_without_changing_results(spark, how):
    fact_df = spark.range(3_000).selectExpr(
        "if(id % 3 > 0, -(id % 3), nullif(id, 6)) AS key", "id"
    )
    lookup_df = spark.range(-2, 4_000).selectExpr(
        "floor(id / 2) AS key", "id AS detail"
    )
    large_table_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, large_table_conf):
        joined_df = skew_aware_join(
            fact_df,
            lookup_df,
            "key",
            how,
            hot=detect_hot_keys(fact_df, "key", hot_rows=100),
        )
        assert_rows_equal(joined_df, fact_df.join(lookup_df, "key", how))
        key_partitions = collect_rows(joined_df.select("key", F.spark_partition_id()))
    assert (
        len({partition_id for key, partition_id in key_partitions if key in (-1, -2)})
        > 3
    )
