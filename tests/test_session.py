"""Tests for Spark session configuration, concurrent steps and cleanup of intermediate results."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from spendloom.primitives.overlap import meanwhile
from spendloom.primitives.scratch import short_lived_scratch, stage


def get_input_files(df):
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def test_explicit_settings_override_session_defaults(spark):
    assert spark.conf.get("spark.sql.session.timeZone") != "UTC"
    assert spark.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"


def test_background_step_inherits_job_tags(spark):
    spark.sparkContext.addJobTag("nightly")
    try:
        with meanwhile(
            lambda df: spark.sparkContext.getJobTags(), spark.range(1)
        ) as tags_future:
            pass
    finally:
        spark.sparkContext.removeJobTag("nightly")
    assert "nightly" in tags_future.result()


def test_background_step_exception_propagates_to_caller(spark):
    with pytest.raises(ZeroDivisionError), meanwhile(
        lambda df: 1 / df.count(), spark.range(0)
    ):
        pass


def test_scratch_context_removes_only_its_own_files(spark):
    existing_files = get_input_files(stage(spark.range(1)))
    with short_lived_scratch(spark):
        with meanwhile(stage, spark.range(1)) as stage_future:
            scoped_files = get_input_files(stage(spark.range(1)))
        scoped_files += get_input_files(stage_future.result())
        assert all(path.exists() for path in scoped_files)
    assert not any(path.exists() for path in scoped_files)
    assert all(path.exists() for path in existing_files)
