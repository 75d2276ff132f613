"""Fork lineage: resolve direct and transitive forks to their root repository."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.functions.payload import payload_field
from forgepulse.operators.skew import skew_aware_join
from forgepulse.schemas import INTEGER
from forgepulse.scratch import Snapshot


def get_fork_parents(events: DataFrame) -> DataFrame:
    """Return the ``parent_id`` of each fork's ``repo_id``, taking the smallest if events conflict."""
    # Wrap the field in a generator so that the filter does not parse the payload again.
    fork_id = F.explode(F.array(payload_field("forkee", "id", INTEGER)))
    return (
        events.filter(F.col("type") == "ForkEvent")
        .select(fork_id.alias("repo_id"), F.col("repo.id").alias("parent_id"))
        .filter(F.col("repo_id") != F.col("parent_id"))
        .groupBy("repo_id")
        .agg(F.min("parent_id").alias("parent_id"))
    )


def resolve_fork_lineage(parents: DataFrame) -> DataFrame:
    """Return each fork's ``root_id``, its ``depth`` and the root's fork count (``family_forks``).

    Pointer jumping doubles the distance covered in each iteration, so a chain of length n takes
    about log n iterations. Every iteration resolves at least one fork unless all remaining forks
    lead into cycles; those get nulls.
    """
    initial = parents.withColumns(
        {
            "ancestor": F.col("parent_id"),
            "depth": F.lit(1).cast("long"),
            "rooted": F.lit(False),
        }
    )
    state = Snapshot(initial, unrooted=F.count_if(~F.col("rooted")))
    prev_unrooted = None
    while state.measures["unrooted"] not in (0, prev_unrooted):
        prev_unrooted = state.measures["unrooted"]
        state = state.followed_by(_jump_pointers(state.rows))

    is_rooted = F.col("rooted")
    forks = state.rows.withColumns(
        {
            "root_id": F.when(is_rooted, F.col("ancestor")),
            "depth": F.when(is_rooted, F.col("depth")),
        }
    )
    fork_counts = forks.groupBy("root_id").agg(F.count("*").alias("family_forks"))
    return skew_aware_join(forks, fork_counts, "root_id", "left").select(
        "repo_id", "parent_id", "root_id", "depth", "family_forks"
    )


def _jump_pointers(forks: DataFrame) -> DataFrame:
    ancestors = forks.selectExpr(
        "repo_id AS ancestor",
        "ancestor AS next",
        "depth AS steps",
        "rooted AS next_is_root",
    )
    updated = skew_aware_join(
        forks.filter("NOT rooted"), ancestors, "ancestor", "left"
    ).selectExpr(
        "repo_id",
        "parent_id",
        "coalesce(next, ancestor) AS ancestor",
        "depth + coalesce(steps, 0) AS depth",
        "coalesce(next_is_root, true) AS rooted",
    )
    return forks.filter("rooted").unionByName(updated)
