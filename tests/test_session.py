from contextlib import ExitStack

import pytest

from forgepulse.session import session_settings, run_concurrently

OVERWRITE_MODE_KEY = "spark.sql.sources.partitionOverwriteMode"


def test_setting_persists_until_last_overlapping_context_exits(spark):
    with ExitStack() as first, ExitStack() as second:
        first.enter_context(session_settings(spark, {OVERWRITE_MODE_KEY: "DYNAMIC"}))
        second.enter_context(session_settings(spark, {OVERWRITE_MODE_KEY: "DYNAMIC"}))
        first.close()
        with session_settings(spark, {OVERWRITE_MODE_KEY: "STATIC"}):
            assert spark.conf.get(OVERWRITE_MODE_KEY) == "STATIC"
        assert spark.conf.get(OVERWRITE_MODE_KEY) == "DYNAMIC"
    assert spark.conf.get(OVERWRITE_MODE_KEY, None) is None


def test_concurrent_actions_inherit_local_properties_and_finish_when_one_fails(spark):
    context, observed_values = spark.sparkContext, []

    def fail():
        raise ConnectionError

    context.setLocalProperty("caller", "test")
    with pytest.raises(ConnectionError):
        run_concurrently(
            spark,
            fail,
            lambda: observed_values.append(context.getLocalProperty("caller")),
        )
    assert observed_values == ["test"]
