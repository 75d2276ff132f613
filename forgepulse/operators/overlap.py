"""Exact top-N repository similarity by shared users, with skew handling for high-degree users.

Generating a user's repository pairs is quadratic in that user's degree, so there are two paths:

* A low-degree user has at most ``max_reach`` repositories. Pairing those costs a bounded amount of
  work per link, and each pair is counted in the partition of one of its two repositories. Any
  high-degree users that the pair also shares are added afterwards.
* The repositories of a high-degree user are never paired. A match based only on high-degree users
  has at least two, and is found through the one with the lowest degree, its *anchor*, so a
  repository's highest-degree user is never needed as an anchor. For each anchor, repositories of
  equal size with the same higher-degree users form an equivalence class, and only its first few
  members can be a top match. Classes are compared by blocked matrix multiplication, and each task
  emits only the top matches per class.

No users are dropped and nothing is approximated; ``max_reach`` only moves work between the paths.
"""

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse.functions.filters import text_in
from forgepulse.operators import overlap_tasks
from forgepulse.operators.ranking import top_n_per_group
from forgepulse.operators.skew import HOT_KEY_ROWS, skew_aware_join, estimate_task_count
from forgepulse.schemas import INTEGER
from forgepulse.scratch import Workspace, materialize

MIN_SHARED_USERS = 2
MAX_LOW_DEGREE = 200
CLASSES_PER_BLOCK = 1_500

# A repository with more users than this is treated as hot: its pairs can make it a hot key.
CROWDED_SIZE = HOT_KEY_ROWS // MAX_LOW_DEGREE

# Cap on hot repositories. Any repository outside the largest 1,000 has under 0.1% of the links.
MAX_CROWDED = 1_000

_CLASS_KEY = ["anchor", "size", "digest_low", "digest_high"]
_PAIR_KEY = ["repo_id", "related_repo_id"]
_MATCH_COLUMNS = ["repo_id", "size", "related_repo_id", "related_size"]

# Pickle the task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(overlap_tasks)


def find_similar_repos(
    links: DataFrame,
    top: int,
    max_reach: int = MAX_LOW_DEGREE,
    classes_per_block: int = CLASSES_PER_BLOCK,
) -> DataFrame:
    """Return each repository's ``top`` matches by Jaccard similarity.

    A match needs at least two shared users. Ties are broken by the smaller id. ``links`` must hold
    distinct (user, repo) rows and should be materialized, as it is read several times. The result
    is materialized and has no lineage dependency on ``links``.
    """
    with Workspace() as workspace:
        return materialize(
            find_similar_repos_with_scratch(
                workspace, links, top, max_reach, classes_per_block
            )
        )


def find_similar_repos_with_scratch(
    workspace: Workspace,
    links: DataFrame,
    top: int,
    max_reach: int = MAX_LOW_DEGREE,
    classes_per_block: int = CLASSES_PER_BLOCK,
) -> DataFrame:
    """Like ``find_similar_repos``, but the result is only valid while ``workspace`` is open."""
    user_degrees = workspace.store(
        links.groupBy("user_id").agg(F.count("*").alias("reach"))
    )
    high_degree_users = workspace.store(user_degrees.filter(F.col("reach") > max_reach))
    repo_sizes = links.groupBy("repo_id").agg(F.count("*").alias("size"))
    repo_sizes = workspace.store(repo_sizes.filter(F.col("size") >= MIN_SHARED_USERS))
    pair_count_expr = f"if(reach > {max_reach}, 0, reach * (reach - 1) div 2)"
    (link_and_pair_count,) = user_degrees.selectExpr(
        f"sum(reach + {pair_count_expr})"
    ).first()
    # A task holds its pairs twice: in Spark's partial aggregate and in its final aggregate.
    tasks = estimate_task_count(links.sparkSession, 2 * (link_and_pair_count or 0))
    hot_repo_ids = _find_hot_repos(repo_sizes)
    if high_degree_users.isEmpty():
        return _best(
            _build_symmetric_matches(
                _count_low_degree_pairs(links, hot_repo_ids, tasks),
                repo_sizes,
                hot_repo_ids,
                tasks,
            ),
            top,
        )

    high_degree_links = workspace.store(
        skew_aware_join(links, high_degree_users, "user_id")
    )
    pairs = _count_low_degree_pairs(
        skew_aware_join(links, high_degree_users, "user_id", "left_anti"),
        hot_repo_ids,
        tasks,
    )
    pairs = _add_high_degree_users(pairs, high_degree_links, hot_repo_ids, tasks)
    matches = _build_symmetric_matches(
        pairs, repo_sizes, hot_repo_ids, tasks
    ).unionByName(
        _find_anchor_matches(
            workspace, high_degree_links, repo_sizes, top, classes_per_block
        )
    )
    # Deduplicate pairs found more than once. The maximum is the complete shared-user count.
    return _best(
        matches.groupBy(*_MATCH_COLUMNS).agg(
            F.max("shared_users").alias("shared_users")
        ),
        top,
    )


def _find_hot_repos(repo_sizes: DataFrame) -> list[int]:
    """Return the ids of the largest hot repositories. They affect the plan, never the result."""
    hot_repos = repo_sizes.dropna().filter(F.col("size") > CROWDED_SIZE)
    largest_repos = hot_repos.orderBy(F.desc("size"), "repo_id").limit(MAX_CROWDED)
    return [row.repo_id for row in largest_repos.collect()]


def _is_in_repo_ids(column: str, repo_ids: list[int]) -> Column:
    return text_in(column, map(str, repo_ids), INTEGER)


def _count_low_degree_pairs(
    links: DataFrame, hot_repo_ids: list[int], tasks: int
) -> DataFrame:
    """Count the low-degree ``shared_users`` of each repository pair, in one direction only.

    A pair's users are rarely in the same partition, so map-side aggregation saves little. Pairs are
    instead shuffled as one array per link and exploded after repartitioning by ``repo_id``.

    No arrays are shuffled to a hot repository. It sorts last in them, so its pairs are counted
    under the other repository. Pairs of two hot repositories have low cardinality and occur often,
    so they are aggregated before the shuffle.
    """
    is_hot = _is_in_repo_ids("repo_id", hot_repo_ids)
    adjacency_lists = _with_later_repos(links, is_hot, tasks).filter(~is_hot)
    pairs = _count_pairs(adjacency_lists.repartition(tasks, "repo_id"))
    if not hot_repo_ids:
        return pairs
    hot_pairs = _count_pairs(_with_later_repos(links.filter(is_hot), is_hot, tasks))
    return pairs.unionByName(hot_pairs.repartition(tasks, "repo_id"))


def _with_later_repos(links: DataFrame, sorts_last: Column, tasks: int) -> DataFrame:
    """Return each link's ``repo_id`` with the ``later_repos`` in its user's sorted list, if any."""
    leading_repos = F.sort_array(F.collect_list(F.when(~sorts_last, F.col("repo_id"))))
    trailing_repos = F.sort_array(F.collect_list(F.when(sorts_last, F.col("repo_id"))))
    later_repos = F.slice("repos", F.col("index") + 2, F.size("repos"))
    return (
        links.repartition(tasks, "user_id")
        .groupBy("user_id")
        .agg(F.concat(leading_repos, trailing_repos).alias("repos"))
        .select("repos", F.posexplode("repos").alias("index", "repo_id"))
        .filter(F.col("index") + 1 < F.size("repos"))
        .select("repo_id", later_repos.alias("later_repos"))
    )


def _count_pairs(adjacency_lists: DataFrame) -> DataFrame:
    return (
        adjacency_lists.select(
            "repo_id", F.explode("later_repos").alias("related_repo_id")
        )
        .groupBy(*_PAIR_KEY)
        .agg(F.count("*").alias("shared_users"))
    )


def _add_high_degree_users(
    pairs: DataFrame, high_degree_links: DataFrame, hot_repo_ids: list[int], tasks: int
) -> DataFrame:
    """Add shared high-degree users to each pair's count, probing from the side that has fewer."""
    high_degree_counts = high_degree_links.groupBy("repo_id").agg(
        F.count("*").alias("width")
    )
    is_smaller_side = F.col("width") <= F.col("related_width")
    oriented_pairs = _join_pair_details(
        pairs, high_degree_counts, hot_repo_ids, tasks
    ).select(
        *_PAIR_KEY,
        F.when(is_smaller_side, F.col(_PAIR_KEY[0]))
        .otherwise(F.col(_PAIR_KEY[1]))
        .alias("narrow"),
        F.when(is_smaller_side, F.col(_PAIR_KEY[1]))
        .otherwise(F.col(_PAIR_KEY[0]))
        .alias("broad"),
    )
    candidate_users = skew_aware_join(
        oriented_pairs,
        high_degree_links.selectExpr("repo_id AS narrow", "user_id"),
        "narrow",
    )
    shared_users = skew_aware_join(
        candidate_users,
        high_degree_links.selectExpr("repo_id AS broad", "user_id"),
        ["broad", "user_id"],
    )
    shared_counts = shared_users.groupBy(*_PAIR_KEY).agg(
        F.count("*").alias("shared_users")
    )
    shared_counts = _swap_pair_ids(
        shared_counts, _is_in_repo_ids("repo_id", hot_repo_ids)
    )
    # A union of co-partitioned inputs preserves partitioning, so only the new counts are shuffled.
    return (
        pairs.unionByName(shared_counts.repartition(tasks, "repo_id"))
        .groupBy(*_PAIR_KEY)
        .agg(F.sum("shared_users").alias("shared_users"))
    )


def _build_symmetric_matches(
    pairs: DataFrame, repo_sizes: DataFrame, hot_repo_ids: list[int], tasks: int
) -> DataFrame:
    """Return pairs with enough shared users in both directions, with both repository sizes."""
    meets_threshold = F.col("shared_users") >= MIN_SHARED_USERS
    matches = _join_pair_details(
        pairs.filter(meets_threshold), repo_sizes, hot_repo_ids, tasks
    )
    both_directions = F.stack(
        F.lit(2), *_MATCH_COLUMNS, *_MATCH_COLUMNS[2:], *_MATCH_COLUMNS[:2]
    )
    return matches.select(both_directions.alias(*_MATCH_COLUMNS), "shared_users")


def _find_anchor_matches(
    workspace: Workspace,
    high_degree_links: DataFrame,
    repo_sizes: DataFrame,
    top: int,
    classes_per_block: int,
) -> DataFrame:
    """Find each repository's top matches per anchor, counting only it and higher-degree users."""
    # A repository may match itself, so keep one extra candidate throughout.
    candidate_limit = top + 1
    users_by_degree = F.sort_array(F.collect_list(F.struct("reach", "user_id")))[
        "user_id"
    ]
    repos = high_degree_links.groupBy("repo_id").agg(users_by_degree.alias("users"))
    repos = workspace.store(
        repos.filter(F.size("users") >= MIN_SHARED_USERS).join(repo_sizes, "repo_id")
    )

    # Identify user sets by a 128-bit digest to avoid shuffling the full set with every row.
    higher_degree_users = F.slice("users", F.col("index") + 2, F.size("users"))
    anchors = F.posexplode(F.slice("users", 1, F.size("users") - 1)).alias(
        "index", "anchor"
    )
    digest_columns = [
        F.xxhash64(F.lit(name), higher_degree_users).alias(name)
        for name in _CLASS_KEY[2:]
    ]
    class_members = workspace.store(
        repos.select("*", anchors).select(
            "repo_id", "index", "anchor", "size", *digest_columns
        )
    )
    classes = workspace.store(
        top_n_per_group(class_members, _CLASS_KEY, ["repo_id"], candidate_limit)
        .groupBy(*_CLASS_KEY)
        .agg(
            F.min("repo_id").alias("repo_id"),
            F.min_by("index", "repo_id").alias("index"),
            F.collect_list("repo_id").alias("offers"),
        )
    )

    block_counts = classes.groupBy("anchor").agg(
        F.ceil(F.count("*") / classes_per_block).alias("blocks")
    )
    block_id = F.pmod(F.xxhash64("repo_id"), F.col("blocks")).alias("block")
    class_matches = (
        skew_aware_join(
            skew_aware_join(classes, block_counts, "anchor"),
            repos.drop("size"),
            "repo_id",
        )
        .select(
            "anchor",
            "repo_id",
            "size",
            "offers",
            higher_degree_users.alias("wider"),
            block_id,
            "blocks",
        )
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .groupBy("anchor", "low", "high")
        .applyInArrow(
            lambda block_pair: overlap_tasks.find_most_similar_classes(
                block_pair, candidate_limit
            ),
            overlap_tasks.MATCH_SCHEMA,
        )
    )
    order_by = [F.desc("similarity"), F.array_min("offers")]
    top_matches = top_n_per_group(
        class_matches, ["anchor", "repo_id"], order_by, candidate_limit
    )
    class_candidates = top_matches.join(
        classes.select(*_CLASS_KEY, "repo_id"), ["anchor", "repo_id"]
    ).drop("repo_id")
    return (
        skew_aware_join(class_members, class_candidates, _CLASS_KEY)
        .withColumn("related_repo_id", F.explode("offers"))
        .filter(F.col("repo_id") != F.col("related_repo_id"))
        .select(*_MATCH_COLUMNS, "shared_users")
    )


def _best(matches: DataFrame, top: int) -> DataFrame:
    union_size = F.col("size") + F.col("related_size") - F.col("shared_users")
    scored_matches = matches.withColumn(
        "similarity", F.col("shared_users") / union_size
    )
    top_matches = top_n_per_group(
        scored_matches, ["repo_id"], [F.desc("similarity"), "related_repo_id"], top
    )
    return top_matches.select(
        "repo_id", "position", "related_repo_id", "shared_users", "similarity"
    )


def _join_pair_details(
    pairs: DataFrame, lookup_df: DataFrame, hot_repo_ids: list[int], tasks: int
) -> DataFrame:
    """Look up one attribute for both repositories of each pair, moving a hot one from last to first.

    Newly counted pairs are already partitioned by ``repo_id``, so the first join does not shuffle
    them. The lookup is repartitioned once for both joins, and ``tasks`` bounds its partition size
    as it does for the links.

    A pair with a hot repository is partitioned by its other repository, which avoids a hot key and
    lets a top-N ranking prune it locally. Only the lookup rows of hot repositories are broadcast:
    at most ``MAX_CROWDED`` rows.
    """
    _, value_column = lookup_df.columns
    partitioned_lookup = lookup_df.repartition(tasks, "repo_id")
    related_lookup = partitioned_lookup.toDF(
        "related_repo_id", f"related_{value_column}"
    )
    joined_pairs = skew_aware_join(
        pairs, partitioned_lookup, "repo_id", tasks=tasks, hashed=True
    )
    swapped_pairs = _swap_pair_ids(
        joined_pairs, _is_in_repo_ids("related_repo_id", hot_repo_ids)
    )
    enriched_pairs = skew_aware_join(
        swapped_pairs, related_lookup, "related_repo_id", tasks=tasks, hashed=True
    )

    # A swapped pair was joined on the same repository twice and still needs the hot one's value.
    is_hot = _is_in_repo_ids("repo_id", hot_repo_ids)
    hot_lookup = lookup_df.filter(is_hot).withColumnRenamed(value_column, "of_crowded")
    return (
        enriched_pairs.join(F.broadcast(hot_lookup), "repo_id", "left")
        .filter(~is_hot | F.col("of_crowded").isNotNull())
        .withColumn(value_column, F.coalesce("of_crowded", value_column))
        .drop("of_crowded")
    )


def _swap_pair_ids(pairs: DataFrame, condition: Column) -> DataFrame:
    """Swap the two ids of the pairs that match ``condition``."""
    repo_id, related_repo_id = map(F.col, _PAIR_KEY)
    return pairs.withColumns(
        {
            "repo_id": F.when(condition, related_repo_id).otherwise(repo_id),
            "related_repo_id": F.when(condition, repo_id).otherwise(related_repo_id),
        }
    )
