"""Detect cliques of mutually similar shingle sets without pairwise comparisons.

The *consensus* of a candidate group is the ``c`` shingles found in a majority of its sets. If two
sets are missing ``d1`` and ``d2`` of those and have ``a1`` and ``a2`` extra shingles, their
intersection has at least ``c - d1 - d2`` shingles and their union at most ``c + a1 + a2``. So any
two sets with ``d + t * a <= (1 - t) * c / 2`` have a Jaccard similarity of at least ``t``. Such sets
form a *clique*, whose edge count follows from its size alone.

When only connectivity matters, each member just has to be similar to the set nearest the consensus.
This admits sets at up to twice the distance, such as all edited copies of one original.

The bound holds for any group and any consensus; a poor choice only makes the clique smaller. All
steps are aggregations and joins, so no task ever holds an entire group in memory.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.operators.skew import skew_aware_join
from forgepulse.scratch import Workspace


def find_cliques(
    candidates: DataFrame,
    threshold: Fraction,
    scratch: Workspace,
    only_connected: bool = False,
) -> DataFrame:
    """Return ``set_id``, ``copies`` and ``clique`` for the sets close to their group's consensus.

    ``candidates`` has one row per set: ``set_id``, ``crowd`` (the group id), ``size``, ``copies``
    and ``shingles``, which may omit shingles unique to that set. Each group yields at most one
    clique. With ``only_connected``, members may be connected indirectly through another member.
    """
    candidates = scratch.store(candidates)
    group_sizes = candidates.groupBy("crowd").agg(F.count("*").alias("sets"))
    postings = candidates.select("crowd", F.explode("shingles").alias("shingle"))
    # The collected list is bounded: a consensus is less than twice its group's average set size.
    consensus = (
        skew_aware_join(
            postings.groupBy("crowd", "shingle").count(), group_sizes, "crowd"
        )
        .filter("2 * count > sets")
        .groupBy("crowd")
        .agg(F.collect_list("shingle").alias("consensus"))
    )
    consensus_size = F.size("consensus").cast("long")
    num_shared = F.size(F.array_intersect("shingles", "consensus"))
    num_missing = consensus_size - num_shared
    num_extra = F.col("size") - num_shared
    distance = num_missing * threshold.denominator + num_extra * threshold.numerator
    tolerance = consensus_size * (threshold.denominator - threshold.numerator)
    distances = scratch.store(
        skew_aware_join(candidates, consensus, "crowd").select(
            "set_id",
            "copies",
            "crowd",
            distance.alias("distance"),
            tolerance.alias("leeway"),
        )
    )
    scratch.release(candidates)
    if only_connected:
        min_distances = distances.groupBy("crowd").agg(
            F.min("distance").alias("nearest")
        )
        members = skew_aware_join(distances, min_distances, "crowd").filter(
            "distance + nearest <= leeway"
        )
    else:
        members = distances.filter("2 * distance <= leeway")
    return members.select("set_id", "copies", F.col("crowd").alias("clique"))


def build_clique_links(cliques: DataFrame) -> DataFrame:
    """Link each member (``vertex``) to the smallest ``set_id`` in its clique (``neighbour``).

    ``linked`` is the number of documents in the clique's other sets.
    """
    totals = cliques.groupBy("clique").agg(
        F.min("set_id").alias("neighbour"), F.sum("copies").alias("documents")
    )
    return skew_aware_join(cliques, totals, "clique").selectExpr(
        "set_id AS vertex", "neighbour", "documents - copies AS linked"
    )
