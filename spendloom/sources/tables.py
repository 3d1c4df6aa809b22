"""Schemas and readers for the input tables, which share one data directory.

Each table is a file or directory named `<table>.parquet` or `<table>.jsonl` (JSON Lines). The two registries can also
be provided as a `<table>.json` settings file: a single JSON object that maps each client slug to its settings.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, isnotnull, posexplode
from pyspark.sql.types import StructType

from spendloom.primitives.folders import Folder

REGISTRIES = ("sync_registry", "property_registry")

# A record that does not match the schema indicates an ingestion error, so fail instead of parsing it as a row of nulls.
_STRICT_READ_OPTIONS = {"mode": "FAILFAST", "timeZone": "UTC"}

_ID_NAME_SCHEMA = "struct<id string, name string>"

SCHEMAS = {
    # One row per ingested page of a platform's metrics report, including the request parameters.
    "report_pages": """
        pull_id bigint, page_no int, page_count int, platform string, resource string, account_id string,
        range_start date, range_end date, fetched_at timestamp, conversions_supported boolean, landed_at timestamp,
        status string, error string, body string""",
    # One row per LinkedIn metadata API response.
    "linkedin_responses": """
        response_id bigint, fetched_at timestamp, account_id string, kind string, entity_key string, status string,
        body string""",
    # Rows from each Google account's ad and asset reports.
    "google_media": f"""
        row_id bigint, account_id string, resource string, campaign {_ID_NAME_SCHEMA}, ad_group {_ID_NAME_SCHEMA},
        ad_group_ad struct<
            status string,
            ad struct<id string, name string, type string, video_ad struct<video struct<asset string>>>>,
        ad_group_ad_asset_view struct<field_type string>,
        asset struct<
            id string, name string, resource_name string, type string,
            youtube_video_asset struct<youtube_video_id string, youtube_video_title string>>,
        metrics struct<impressions bigint, clicks bigint, cost_micros bigint, conversions double>""",
    # Rows from each Meta account's ad listing.
    "meta_ads": f"""
        row_id bigint, account_id string, id string, name string, status string, effective_status string,
        campaign {_ID_NAME_SCHEMA}, adset {_ID_NAME_SCHEMA},
        creative struct<
            id string, name string, thumbnail_url string, image_url string, video_id string,
            object_story_spec struct<
                video_data struct<video_id string, image_url string>,
                link_data struct<child_attachments array<struct<video_id string, name string>>>>,
            asset_feed_spec struct<videos array<struct<video_id string>>>>""",
    # One row of metadata per Meta video.
    "meta_videos": "id string, source string, permalink_url string, picture string, title string",
    # Rows from each platform's account listing.
    "ad_accounts": """
        row_id bigint, platform string, listing string, id string, account_id string, name string,
        business_name string, reference string, account_status int, status string, currency string,
        account_type string, time_zone string, error string""",
    # Manually maintained entries that map a client to its ad accounts and warehouse datasets.
    "sync_registry": """
        entry_no bigint, client_key string, label string, bq_project_id string, project string,
        bq_dataset_google string, bq_dataset_meta string, bq_dataset_linkedin string,
        google_ads_customer_id string, meta_account_id string, linkedin_account_id string""",
    # Manually maintained entries that map a client to its web property.
    "property_registry": """
        entry_no bigint, client_key string, label string, bq_project_id string, project string,
        bq_dataset_id string, dataset string, account_id string""",
    # Initial state of the unified warehouse before any job runs: one row per source, account and day.
    "metrics_daily": """
        source string, account_id string, metric_date date, spend decimal(18,6), clicks bigint, impressions bigint,
        conversions decimal(18,6), conversion_value decimal(18,6), synced_at timestamp""",
    # Raw daily metric rows submitted to the warehouse writer.
    "metric_batches": """
        row_id bigint, batch_id bigint, source string, account_id string, received_at timestamp, metric_date string,
        metric_date_alt string, spend double, clicks bigint, impressions bigint, conversions double,
        conversion_value double, conversion_value_alt double""",
    # Manually entered monthly budgets by client and platform.
    "client_budgets": "entry_no bigint, client_key string, platform string, month date, amount decimal(18,6)",
    # One row per logged request to the reporting service.
    "service_requests": """
        request_id bigint, requested_at timestamp, route string, request_json string, status string, error string,
        response_json string, row_count int, ttl_seconds int""",
    # One row per exported web event.
    "web_events": """
        dataset string, project string, table_suffix string, event_date string, event_timestamp timestamp,
        event_name string, user_pseudo_id string, user_id string, device_category string,
        traffic_source struct<source string, medium string, campaign_id string>,
        event_params array<struct<
            key string, value struct<string_value string, int_value bigint, double_value double>>>""",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    suffix = _detect_file_suffix(spark, data_dir, name)
    path = f"{data_dir}/{name}.{suffix}"
    reader = spark.read.schema(SCHEMAS[name])
    if suffix == "json":
        return _parse_registry_entries(
            spark.read.text(path, wholetext=True), StructType.fromDDL(SCHEMAS[name])
        )
    return (
        reader.parquet(path)
        if suffix == "parquet"
        else reader.options(**_STRICT_READ_OPTIONS).json(path)
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a streaming file source."""
    suffix = _detect_file_suffix(spark, data_dir, name)
    path = f"{data_dir}/{name}.{suffix}"
    reader = spark.readStream.schema(SCHEMAS[name])
    if Folder(spark, path).is_file():
        # The streaming file source treats a plain path as a directory, but accepts a glob that matches a single file.
        path = f"{data_dir}/{{{name}.{suffix}}}"
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return (
        reader.parquet(path)
        if suffix == "parquet"
        else reader.options(**_STRICT_READ_OPTIONS).json(path)
    )


def _detect_file_suffix(spark: SparkSession, data_dir: str, name: str) -> str:
    suffixes = (
        ("parquet", "jsonl", "json") if name in REGISTRIES else ("parquet", "jsonl")
    )
    for suffix in suffixes:
        if Folder(spark, f"{data_dir}/{name}.{suffix}").exists():
            return suffix
    raise FileNotFoundError(
        f"{data_dir} has no table {name} ending in .{' or .'.join(suffixes)}"
    )


def _parse_registry_entries(settings: DataFrame, schema: StructType) -> DataFrame:
    """Parse a settings file into one row per client, numbered in file order. Non-object entries are skipped."""
    entry_schema = StructType(
        [field for field in schema if field.name not in ("entry_no", "client_key")]
    )
    clients = from_json("value", "map<string, variant>", _STRICT_READ_OPTIONS)
    return (
        settings.select(posexplode(clients).alias("place", "client_key", "entry"))
        .withColumn("entry", col("entry").try_cast(entry_schema))
        .where(isnotnull("entry"))
        .select(
            (col("place") + 1).cast("bigint").alias("entry_no"), "client_key", "entry.*"
        )
    )
