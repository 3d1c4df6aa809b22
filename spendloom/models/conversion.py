"""Predict a session's conversion probability from features known at session start.

A session's log-odds are the overall log-odds plus one effect each for its channel, device, landing page section and
site. The factors are fitted in that order, each on the residuals of the previous ones. All sums are exact, so unlike
a gradient method, the fit does not depend on partitioning or task completion order. Effects are stored as tables,
which analysts can query and which scale to any number of sites and channels.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    count_if,
    exp,
    lit,
    ln,
    lower,
    regexp_extract,
)

from spendloom.functions.events import PROPERTY_KEY
from spendloom.functions.measures import null_to_zero, sum_columns
from spendloom.functions.text import null_to_empty
from spendloom.primitives.folders import Folder
from spendloom.primitives.scratch import stage

FACTORS = ("channel", "device", "section", "site")

# Prior standard deviation of an effect. Shrinks the effects of rare values toward zero.
_EFFECT_PRIOR_SCALE = 0.4

_COUNT_COLUMNS = ("sessions", "conversions")
_OVERALL = "overall"


@dataclass(frozen=True)
class ConversionModel:
    """The overall conversion log-odds and one table per factor with each value's additive `effect`."""

    log_odds: float
    effects: Mapping[str, DataFrame]

    @classmethod
    def fit(cls, sessions: DataFrame, folder: Folder) -> "ConversionModel":
        """Fit on sessions labelled with `converted` and save the model to a new folder. Scans the sessions once."""
        count_exprs = (
            count("*").alias("sessions"),
            count_if("converted").alias("conversions"),
        )
        segment_counts = stage(
            _with_factors(sessions).groupBy(*FACTORS).agg(*count_exprs)
        )
        totals = segment_counts.agg(
            *(null_to_zero(F.sum(name)).alias(name) for name in _COUNT_COLUMNS)
        )
        model = cls(_compute_overall_log_odds(stage(totals, folder / _OVERALL)), {})
        for factor in FACTORS:
            effects = stage(
                _estimate_factor_effects(
                    model._with_probability(segment_counts), factor
                ),
                folder / factor,
            )
            model = cls(model.log_odds, {**model.effects, factor: effects})
        return model

    @classmethod
    def load(cls, folder: Folder) -> "ConversionModel":
        """Load a model saved by `fit`."""
        tables = {
            name: folder.spark.read.parquet((folder / name).path)
            for name in (_OVERALL, *FACTORS)
        }
        return cls(_compute_overall_log_odds(tables.pop(_OVERALL)), tables)

    def score(self, sessions: DataFrame) -> DataFrame:
        """Add each session's conversion `probability`. Labels are not read, and unseen factor values have no effect."""
        return self._with_probability(_with_factors(sessions)).select(
            *sessions.columns, "probability"
        )

    def _with_probability(self, df: DataFrame) -> DataFrame:
        log_odds = lit(self.log_odds)
        for factor, effects in self.effects.items():
            df = df.join(
                effects.select(factor, col("effect").alias(f"{factor}_effect")),
                factor,
                "left",
            )
            log_odds += null_to_zero(f"{factor}_effect")
        return df.withColumn("probability", 1 / (1 + exp(-log_odds)))


def _with_factors(sessions: DataFrame) -> DataFrame:
    first_path_segment = regexp_extract(
        "landing_page", r"\A(?:[^/]*//[^/]*)?/?([^/]*)", 1
    )
    return sessions.withColumns(
        {
            "device": null_to_empty("device_category"),
            "section": null_to_empty(concat(lit("/"), lower(first_path_segment))),
            "site": concat_ws("/", *PROPERTY_KEY),
        }
    )


def _compute_overall_log_odds(totals: DataFrame) -> float:
    """Compute log-odds with a 0.5 pseudocount per outcome, which keeps them finite for empty or single-class data."""
    sessions, conversions = totals.select(*_COUNT_COLUMNS).first()
    return math.log((conversions + 0.5) / (sessions - conversions + 0.5))


def _estimate_factor_effects(segment_counts: DataFrame, factor: str) -> DataFrame:
    """Estimate each factor value's effect, shrinking observed conversions toward the current model's prediction."""
    expected = col("expected")
    sessions = col("sessions")
    precision_ratio = _EFFECT_PRIOR_SCALE**2 * expected * (1 - expected / sessions)
    smoothed = expected + (col("conversions") - expected) * precision_ratio / (
        1 + precision_ratio
    )

    def log_odds(conversions: Column) -> Column:
        return ln(conversions) - ln(sessions - conversions)

    exact_expectation = F.sum((sessions * col("probability")).cast("decimal(28,12)"))
    return (
        segment_counts.groupBy(factor)
        .agg(
            *sum_columns(_COUNT_COLUMNS),
            exact_expectation.cast("double").alias("expected"),
        )
        .select(
            factor,
            *_COUNT_COLUMNS,
            null_to_zero(log_odds(smoothed) - log_odds(expected)).alias("effect"),
        )
    )
