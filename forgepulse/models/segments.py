"""User segmentation by activity category."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.models.work_kinds import ACTIVITY_CATEGORIES, activity_share_aggregates
from forgepulse.operators.accounts import with_event_keys
from forgepulse.scratch import cached, materialize


def segment_users(events: DataFrame, num_segments: int = 5, seed: int = 1) -> DataFrame:
    """Compute each user's activity shares by category and assign a ``segment`` with k-means.

    Most users have few events, so many have identical share profiles. Clustering runs on the distinct
    profiles, weighted by user count. Segments are numbered from 0 by descending push share.
    """
    shares = [share.alias(name) for name, share in activity_share_aggregates().items()]
    users = materialize(
        with_event_keys(events, "user_id").groupBy("user_id").agg(*shares)
    )
    features = array_to_vector(F.array(*ACTIVITY_CATEGORIES))
    with cached(users.groupBy(*ACTIVITY_CATEGORIES).count()) as profiles:
        num_segments = min(num_segments, profiles.count())
        if num_segments < 2:
            return users.withColumn("segment", F.lit(0).cast("long"))
        # Each initialization step finds a new centroid, so k steps suffice even with few profiles.
        kmeans = KMeans(
            k=num_segments,
            initSteps=num_segments,
            weightCol="count",
            seed=seed,
            tol=2e-3,
        )
        model = kmeans.fit(profiles.withColumn("features", features))

    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_ids = [
        sorted(centroids, reverse=True).index(centroid) for centroid in centroids
    ]
    return (
        model.transform(users.withColumn("features", features))
        .withColumn("segment", F.lit(segment_ids)[F.col("prediction")].cast("long"))
        .drop("features", "prediction")
    )
