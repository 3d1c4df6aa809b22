"""Per-client media mix model that estimates each platform's incremental contribution to site conversions.

    conversions = baseline + sum over platforms of beta * adstock / (adstock + half_saturation)

Weekdays and weekends have separate baselines. Adstock is an exponential moving average of spend with a daily retention
rate of `carry_over`. A client's history has one row per day, so each fit is small, and Spark fits all clients in
parallel. The effects are associations in observational data; `r_squared` reports the variance they explain.

Selecting the best of many curves risks overfitting. Curves are therefore selected on the earlier days, and a platform
is credited only if its curve also explains the later days, which are held out from that selection.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, unix_date, when
from pyspark.sql.pandas.types import from_arrow_schema

from spendloom.primitives.picking import union_by_name
from spendloom.primitives.tasks import runs_in_tasks
from spendloom.settings import AD_SOURCES

MIN_DAYS = 28

ADSTOCK_RATES = (0.0, 0.2, 0.4, 0.6, 0.8)

# Candidate half-saturation points, as multiples of the platform's mean daily spend.
SATURATION_FACTORS = (0.5, 1.0, 2.0, 4.0)

# Maximum relative change to each platform's current spend, so proposals stay where the curves are backed by data.
MAX_BUDGET_SHIFT = 0.5

HOLDOUT_FRACTION = 1 / 3

# Evidence is the t-statistic of a platform's effect. It must exceed this on both the training and holdout sets.
_MIN_EVIDENCE = 2.0
_MAX_BACKFIT_ITERATIONS = 12
_EPSILON = 1e-9

_ESTIMATE_COLUMNS = (
    "daily_spend",
    "carry_over",
    "half_saturation",
    "added_conversions",
    "evidence",
    "proposed_daily_spend",
    "proposed_share",
    "r_squared",
)
_FIT_SCHEMA = pa.schema(
    {"client_key": pa.string(), "platform": pa.string(), "days": pa.int64()}
    | dict.fromkeys(_ESTIMATE_COLUMNS, pa.float64())
)


def _build_client_history(
    accounts: DataFrame, properties: DataFrame, metrics: DataFrame
) -> DataFrame:
    """Return one row per client and day with each platform's spend and the site's conversions; null where missing."""
    sites = properties.select("client_key", lit("ga4").alias("source"), "account_id")
    client_accounts = union_by_name(
        accounts.withColumnRenamed("platform", "source"), sites
    )
    metric_value = when(col("source") == "ga4", col("conversions")).otherwise(
        col("spend")
    )
    return (
        metrics.join(client_accounts, ["source", "account_id"])
        .groupBy("client_key", unix_date("metric_date").alias("day"))
        .agg(
            *(
                F.sum(when(col("source") == source, metric_value))
                .cast("double")
                .alias(name)
                for source, name in zip(
                    (*AD_SOURCES, "ga4"), (*AD_SOURCES, "conversions"), strict=True
                )
            )
        )
    )


def recommend_budget_allocation(
    targets: DataFrame, properties: DataFrame, metrics: DataFrame
) -> DataFrame:
    """Return a `status` per client and platform, with the estimated effect and proposed spend where a fit is possible."""
    accounts = targets.select("client_key", "platform", "account_id")
    history = _build_client_history(accounts.dropna(), properties, metrics)
    fits = history.groupBy("client_key").applyInArrow(
        _fit_client, from_arrow_schema(_FIT_SCHEMA)
    )
    status = (
        when(isnull("account_id"), "no_account")
        .when(isnull("dataset"), "no_site")
        .when(col("days") < MIN_DAYS, "short_history")
        .when(isnull("daily_spend"), "no_spend")
        .when(col("added_conversions") > 0, "effect")
        .otherwise("no_effect")
    )
    return (
        accounts.join(properties.select("client_key", "dataset"), "client_key", "left")
        .join(fits, ["client_key", "platform"], "left")
        .fillna({"days": 0})
        .select(
            "client_key", "platform", status.alias("status"), "days", *_ESTIMATE_COLUMNS
        )
    )


@runs_in_tasks
def _fit_client(history: pa.Table) -> pa.Table:
    history = history.sort_by("day")
    day = history["day"].to_numpy()
    conversions = history["conversions"].to_numpy()
    observed = ~np.isnan(conversions)
    spend = np.nan_to_num(
        np.column_stack([history[name].to_numpy() for name in AD_SOURCES])
    ).clip(min=0)
    eligible = (spend[observed].sum(axis=0) > 0) & (observed.sum() >= MIN_DAYS)
    client_fields = {
        "client_key": history["client_key"][0].as_py(),
        "days": observed.sum(),
    }
    unfitted = pa.Table.from_pylist(
        [
            client_fields | {"platform": name}
            for name in np.array(AD_SOURCES)[~eligible]
        ],
        _FIT_SCHEMA,
    )
    if not eligible.any():
        return unfitted

    budget = spend[observed][:, eligible].mean(axis=0)
    carry_over, saturation = (
        grid.ravel() for grid in np.meshgrid(ADSTOCK_RATES, SATURATION_FACTORS)
    )
    half_saturation_grid = np.outer(budget, saturation)
    adstock = _compute_adstock(day, spend[:, eligible], carry_over)[observed]
    responses = adstock / (adstock + half_saturation_grid)

    is_weekend = (day[observed] + 3) % 7 >= 5
    outcome = _subtract_baseline(conversions[observed], is_weekend)
    t_stats = _compute_holdout_evidence(responses, conversions[observed], is_weekend)
    significant = t_stats > _MIN_EVIDENCE
    curve_idx, beta, residual = _backfit(
        _subtract_baseline(responses, is_weekend) * significant[:, None], outcome
    )

    platform_idx = np.arange(len(budget))
    half_saturation = half_saturation_grid[platform_idx, curve_idx]
    shrinkage_factor = (
        1 - (_MIN_EVIDENCE / t_stats[significant].min(initial=np.inf)) ** 2
    )
    proposed_spend = budget + shrinkage_factor * (
        _optimize_allocation(budget, beta, half_saturation) - budget
    )
    fitted = {
        **{name: [value] * len(budget) for name, value in client_fields.items()},
        "platform": np.array(AD_SOURCES)[eligible],
        "daily_spend": budget,
        "carry_over": pa.array(carry_over[curve_idx], mask=beta == 0),
        "half_saturation": pa.array(half_saturation, mask=beta == 0),
        "added_conversions": beta * responses[:, platform_idx, curve_idx].sum(axis=0),
        "evidence": t_stats,
        "proposed_daily_spend": proposed_spend,
        "proposed_share": proposed_spend / proposed_spend.sum(),
        "r_squared": [
            1 - residual @ residual / (outcome @ outcome) if outcome.any() else None
        ]
        * len(budget),
    }
    return pa.concat_tables([pa.table(fitted, schema=_FIT_SCHEMA), unfitted])


def _compute_adstock(
    day: np.ndarray, spend: np.ndarray, carry_over: np.ndarray
) -> np.ndarray:
    """Compute geometric adstock by day, platform and candidate curve. Decay also applies across missing days."""
    adstock = spend[:, :, None] * (1 - carry_over)
    adstock[0] = spend[0][:, None]
    for row, decay in enumerate(carry_over ** np.diff(day)[:, None], start=1):
        adstock[row] += decay * adstock[row - 1]
    return adstock


def _subtract_baseline(values: np.ndarray, is_weekend: np.ndarray) -> np.ndarray:
    """Demean weekdays and weekends separately to remove the baseline from the regression."""
    demeaned = values.astype(float)
    for day_type in np.unique(is_weekend):
        demeaned[is_weekend == day_type] -= demeaned[is_weekend == day_type].mean(
            axis=0
        )
    return demeaned


def _compute_holdout_evidence(
    responses: np.ndarray, conversions: np.ndarray, is_weekend: np.ndarray
) -> np.ndarray:
    """Return the holdout t-statistic of each platform's curve selected in training; 0 if training found no effect."""
    is_holdout = np.arange(len(conversions)) >= len(conversions) * (
        1 - HOLDOUT_FRACTION
    )

    def demean_split(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return _subtract_baseline(
            responses[mask], is_weekend[mask]
        ), _subtract_baseline(conversions[mask], is_weekend[mask])

    curve_idx, beta, _ = _backfit(*demean_split(~is_holdout))
    selected = np.flatnonzero(beta)
    t_stats = np.zeros(len(beta))
    holdout_responses, outcome = demean_split(is_holdout)
    curves = holdout_responses[:, selected, curve_idx[selected]]
    gram_inverse = np.linalg.pinv(curves.T @ curves)
    holdout_beta = gram_inverse @ curves.T @ outcome
    residual = outcome - curves @ holdout_beta
    rss = max(residual @ residual, _EPSILON)
    # Inflate the variance for lag-1 autocorrelation, which reduces the effective sample size.
    autocorrelation = np.clip(residual[1:] @ residual[:-1] / rss, 0, 0.95)
    variance = (
        rss
        / (len(outcome) - len(selected) - 2)
        * (1 + autocorrelation)
        / (1 - autocorrelation)
    )
    t_stats[selected] = holdout_beta / np.sqrt(
        variance * np.diag(gram_inverse) + _EPSILON**2
    )
    return t_stats


def _backfit(
    responses: np.ndarray, outcome: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fit by backfitting: for each platform in turn, select the candidate curve that best fits the partial residual.

    Returns each platform's curve index and coefficient, and the daily residuals.
    """
    num_platforms = responses.shape[1]
    curve_idx = np.zeros(num_platforms, int)
    beta = np.zeros(num_platforms)
    residual = outcome.copy()
    norms = np.linalg.norm(responses, axis=0)
    norms[norms < _EPSILON] = np.inf
    for _ in range(_MAX_BACKFIT_ITERATIONS):
        previous_beta = beta.copy()
        for platform in range(num_platforms):
            curves = responses[:, platform]
            residual += beta[platform] * curves[:, curve_idx[platform]]
            projections = residual @ curves / norms[platform]
            best = curve_idx[platform] = projections.argmax()
            variance = max(residual @ residual - projections[best] ** 2, _EPSILON) / (
                len(outcome) - num_platforms - 2
            )
            t_stat = projections[best] / np.sqrt(variance)
            beta[platform] = (
                projections[best] / norms[platform, best]
                if t_stat > _MIN_EVIDENCE
                else 0.0
            )
            residual -= beta[platform] * curves[:, best]
        if np.allclose(beta, previous_beta):
            break
    return curve_idx, beta, residual


def _optimize_allocation(
    budget: np.ndarray, beta: np.ndarray, half_saturation: np.ndarray
) -> np.ndarray:
    """Reallocate the same total budget to equalize marginal returns, within `MAX_BUDGET_SHIFT` of the current split."""
    low = budget * (1 - MAX_BUDGET_SHIFT)
    high = budget * (1 + MAX_BUDGET_SHIFT)
    has_effect = beta > 0
    remaining_budget = budget.sum() - high[has_effect].sum()
    if remaining_budget >= low[~has_effect].sum():
        return np.where(
            has_effect, high, budget * remaining_budget / budget[~has_effect].sum()
        )
    # At a common marginal return m, spend is sqrt(beta * half_saturation / m) - half_saturation: piecewise linear in 1 / sqrt(m).
    slope = np.sqrt(beta * half_saturation)
    knots = np.sort(
        np.concatenate(
            [
                (bound + half_saturation)[has_effect] / slope[has_effect]
                for bound in (low, high)
            ]
        )
    )
    totals = np.clip(np.outer(knots, slope) - half_saturation, low, high).sum(axis=1)
    return np.clip(
        np.interp(budget.sum(), totals, knots) * slope - half_saturation, low, high
    )
