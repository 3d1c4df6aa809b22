"""Normalize the manually maintained client registries into routing tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct, when

from spendloom.functions.ids import normalize_account_id, resolve_property_account_id
from spendloom.functions.text import (
    first_non_empty,
    trim_and_lower,
    non_empty,
    null_to_empty,
    trim_and_unquote,
)
from spendloom.primitives.joins import join_summary
from spendloom.primitives.picking import last_per_key
from spendloom.settings import DEFAULT_DATASETS, DEFAULT_EVENT_DATASET, DEFAULT_PROJECT

# The registry column that holds a client's account on each platform.
ACCOUNT_COLUMNS = {
    "google": "google_ads_customer_id",
    "meta": "meta_account_id",
    "linkedin": "linkedin_account_id",
}

EVENT_TARGET_FIELDS = ("label", "project", "dataset", "account_id")
EVENT_TARGET_ARGUMENTS = ("client_key", "bq_project_id", "bq_dataset_id", "account_id")


def get_client_targets(registry: DataFrame) -> DataFrame:
    """Return one row per client and ad platform, with its destination and normalized account id (null if unset).

    Entries are deduplicated by client key, keeping the last entry without merging fields.
    """
    clients = last_per_key(
        registry.withColumn("client_key", trim_and_lower("client_key")),
        ["client_key"],
        ["entry_no"],
    )
    platforms = array(
        *(
            struct(
                lit(platform).alias("platform"),
                col(f"bq_dataset_{platform}").alias("dataset"),
                lit(DEFAULT_DATASETS[platform]).alias("default_dataset"),
                col(account_column).alias("account_id"),
            )
            for platform, account_column in ACCOUNT_COLUMNS.items()
        )
    )
    project = trim_and_unquote(first_non_empty("bq_project_id", "project"))
    return clients.select("*", inline(platforms)).select(
        "client_key",
        "platform",
        first_non_empty(trim_and_unquote("label"), "client_key").alias("label"),
        first_non_empty(project, lit(DEFAULT_PROJECT)).alias("project"),
        first_non_empty(trim_and_unquote("dataset"), "default_dataset").alias(
            "dataset"
        ),
        non_empty(
            normalize_account_id("platform", trim_and_unquote("account_id"))
        ).alias("account_id"),
    )


def get_client_accounts(registry: DataFrame) -> DataFrame:
    """Return the client_key, platform and account_id of each configured ad account."""
    return (
        get_client_targets(registry)
        .dropna(subset="account_id")
        .select("client_key", "platform", "account_id")
    )


def filter_by_client(targets: DataFrame, client_key: str) -> DataFrame:
    """Filter targets by case-insensitive client key. Raise ValueError if the key is unknown."""
    client_targets = targets.where(col("client_key") == trim_and_lower(lit(client_key)))
    if client_targets.isEmpty():
        raise ValueError(f"No client is registered as {client_key!r}")
    return client_targets


def _filter_complete_properties(registry: DataFrame) -> DataFrame:
    entries = registry.select(
        trim_and_lower("client_key").alias("client_key"),
        "entry_no",
        "label",
        trim_and_unquote(first_non_empty("bq_project_id", "project")).alias("project"),
        trim_and_unquote(first_non_empty("bq_dataset_id", "dataset")).alias("dataset"),
        "account_id",
    )
    return entries.where("project != '' AND dataset != ''")


def _deduplicate_properties(entries: DataFrame) -> DataFrame:
    return last_per_key(entries, ["client_key"], ["entry_no"]).withColumns(
        {
            "label": first_non_empty(trim_and_unquote("label"), "client_key"),
            "account_id": resolve_property_account_id("account_id", "dataset"),
        }
    )


def _build_event_target(
    label: Column, project: Column, dataset: Column, account_id: Column
) -> Column:
    values = (label, project, dataset, resolve_property_account_id(account_id, dataset))
    return struct(
        *(
            value.alias(name)
            for name, value in zip(EVENT_TARGET_FIELDS, values, strict=True)
        )
    )


def _build_default_target() -> Column:
    return _build_event_target(
        lit("default"), lit(DEFAULT_PROJECT), lit(DEFAULT_EVENT_DATASET), lit("")
    )


def get_property_targets(registry: DataFrame) -> DataFrame:
    """Return one event dataset and warehouse account per client, or the default target if no entry is complete.

    Incomplete entries are dropped before deduplication, so they never override an earlier entry for the same client.
    """
    entries = _filter_complete_properties(registry)
    fallback = (
        entries.groupBy()
        .count()
        .where("count = 0")
        .select(_build_default_target().alias("target"))
    )
    fallback = fallback.select(col("target.label").alias("client_key"), "target.*")
    return _deduplicate_properties(entries).unionByName(
        fallback, allowMissingColumns=True
    )


def with_event_target(requests: DataFrame, registry: DataFrame) -> DataFrame:
    """Resolve each row's `EVENT_TARGET_ARGUMENTS` columns to an event target.

    The precedence is client key, explicit project and dataset, then the default. `resolved_by` records which rule
    applied; an unknown client key yields 'unknown_client' and a null target. Other columns pass through.
    """
    registered_targets = _deduplicate_properties(
        _filter_complete_properties(registry)
    ).select("client_key", struct(*EVENT_TARGET_FIELDS).alias("registered"))
    project = col("bq_project_id")
    dataset = col("bq_dataset_id")
    rule = col("resolved_by")
    has_client_key = col("client_key") != ""
    resolved_by = (
        when(has_client_key & col("registered").isNotNull(), "registry")
        .when(has_client_key, "unknown_client")
        .when((project != "") & (dataset != ""), "explicit")
        .otherwise("default")
    )
    target = (
        when(rule == "registry", col("registered"))
        .when(
            rule == "explicit",
            _build_event_target(project, project, dataset, col("account_id")),
        )
        .when(rule == "default", _build_default_target())
    )
    normalized_columns = {
        "client_key": null_to_empty(trim_and_lower("client_key")),
        "bq_project_id": trim_and_unquote(project),
        "bq_dataset_id": trim_and_unquote(dataset),
    }
    return (
        join_summary(
            requests.withColumns(normalized_columns),
            registered_targets,
            ["client_key"],
            "left",
        )
        .withColumn("resolved_by", resolved_by)
        .withColumn("target", target)
        .select(
            *(name for name in requests.columns if name not in EVENT_TARGET_ARGUMENTS),
            "resolved_by",
            "target.*",
        )
    )


def resolve_event_target(
    registry: DataFrame,
    client_key: str | None,
    project: str | None,
    dataset: str | None,
    account_id: str | None,
) -> DataFrame:
    """Resolve the arguments to a single event target. Raise ValueError if the client key is unknown."""
    arguments = (
        lit(value).cast("string")
        for value in (client_key, project, dataset, account_id)
    )
    request = (
        registry.sparkSession.range(1).select(*arguments).toDF(*EVENT_TARGET_ARGUMENTS)
    )
    target = with_event_target(request, registry).where(
        "resolved_by != 'unknown_client'"
    )
    if target.isEmpty():
        raise ValueError(f"No web property is registered for the client {client_key!r}")
    return target
