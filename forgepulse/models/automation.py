"""Detect automated accounts from their behaviour, since most do not identify themselves as bots."""

import math
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.functions.utc import SECONDS_PER_DAY, is_weekend, midnight, time_slot
from forgepulse.models.likelihood import LikelihoodModel, area_under_roc
from forgepulse.models.work_kinds import share_of, activity_share_aggregates
from forgepulse.operators.accounts import with_event_keys
from forgepulse.scratch import materialize

# Shares are smoothed so that one event on a Sunday is weaker evidence than fifty.
_SMOOTHING = 2


@dataclass(frozen=True)
class ClassificationResult:
    """Per-account ``login``, ``split`` and ``score``, the fitted model, and its test ROC AUC."""

    scores: DataFrame
    model: LikelihoodModel
    test_area_under_roc: float | None


def build_behaviour_features(events: DataFrame) -> DataFrame:
    """Build activity, repository and timing features per ``login``. None use the login's text."""
    event_count = F.count("*")
    time_of_day_angle = F.unix_seconds("created_at") * (2 * math.pi / SECONDS_PER_DAY)
    features = {
        **activity_share_aggregates(_SMOOTHING),
        "log_events": F.log(event_count),
        "little_evidence": 1 / (event_count + _SMOOTHING),
        "log_repos": F.log1p(F.count_distinct("repo_id")),
        "weekend_share": share_of(is_weekend("day"), _SMOOTHING),
        # Scheduled jobs tend to run on the quarter hour.
        "scheduled_share": share_of(time_slot("created_at", 60) % 15 == 0, _SMOOTHING),
        # Human activity clusters in waking hours; circular concentration captures this in any time zone.
        "daily_rhythm": F.hypot(
            F.sum(F.sin(time_of_day_angle)), F.sum(F.cos(time_of_day_angle))
        )
        / (event_count + _SMOOTHING),
    }
    return (
        with_event_keys(events, "actor.login")
        .groupBy("actor.login")
        .agg(*[feature.alias(name) for name, feature in features.items()])
        .fillna(0.0)
    )


def get_latest_labels(labels: DataFrame) -> DataFrame:
    """Return each login's latest non-null ``is_automated`` and its ``labelled_at``; true wins ties."""
    non_null_labels = labels.filter(F.col("is_automated").isNotNull())
    latest_label = F.max(F.struct("labelled_at", "is_automated"))
    return (
        non_null_labels.groupBy("login")
        .agg(latest_label.alias("last"))
        .select("login", "last.*")
    )


def classify_accounts(
    events: DataFrame, labels: DataFrame, test_from: date
) -> ClassificationResult:
    """Score all accounts, training on labels before ``test_from`` and evaluating on the rest."""
    accounts = build_behaviour_features(events)
    feature_cols = accounts.drop("login").columns
    split = (
        F.when(F.col("labelled_at").isNull(), "unlabelled")
        .when(F.col("labelled_at") < midnight(test_from), "train")
        .otherwise("test")
    )
    accounts = materialize(
        accounts.join(get_latest_labels(labels), "login", "left").withColumn(
            "split", split
        )
    )
    model = LikelihoodModel.fit(
        accounts.filter("split = 'train'"), feature_cols, "is_automated"
    )
    scored = accounts.withColumn("score", model.score())
    test_auc = area_under_roc(scored.filter("split = 'test'"), "is_automated")
    return ClassificationResult(
        scored.select("login", "split", "score"), model, test_auc
    )
