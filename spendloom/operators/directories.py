"""Normalize each platform's account listings and reconcile them with the client registry."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    count,
    isnull,
    lit,
    max_by,
    size,
    sort_array,
    struct,
    when,
)

from spendloom.functions.ids import (
    to_api_account_id,
    normalize_account_id,
    normalize_linkedin_account_id,
    normalize_meta_account_id,
)
from spendloom.functions.measures import null_to_zero
from spendloom.functions.meta import account_status_label
from spendloom.functions.presets import DateRange
from spendloom.functions.text import first_non_empty, null_to_empty, extract_resource_id
from spendloom.primitives.joins import join_summary
from spendloom.primitives.picking import first_per_key, union_by_name
from spendloom.settings import AD_SOURCES

PLATFORM_ACCOUNT_KEY = ("platform", "account_id")


def _filter_listings(
    listings: DataFrame, platform: str, *listing_names: str
) -> DataFrame:
    return listings.where(
        (col("platform") == platform) & col("listing").isin(*listing_names)
    )


def accessible_google_accounts(listings: DataFrame) -> DataFrame:
    """Return the distinct Google accounts that the credentials can access."""
    account_ids = _filter_listings(listings, "google", "accessible").select(
        "platform", extract_resource_id("id").alias("account_id")
    )
    return account_ids.where("account_id != ''").distinct()


def get_google_accounts(listings: DataFrame) -> DataFrame:
    """Return accessible Google accounts with details. Failed lookups get status 'error'; missing ones, null details."""
    lookups = _filter_listings(listings, "google", "customer").select(
        col("id").alias("account_id"),
        "row_id",
        "name",
        "currency",
        "time_zone",
        "error",
    )
    succeeded = isnull("error")
    detail_fields = {
        "descriptive_name": "name",
        "currency_code": "currency",
        "time_zone": "time_zone",
    }
    return (
        accessible_google_accounts(listings)
        .join(first_per_key(lookups, ["account_id"], ["row_id"]), "account_id", "left")
        .select(
            *PLATFORM_ACCOUNT_KEY,
            concat(lit("customers/"), "account_id").alias("resource_name"),
            *(
                when(succeeded, col(field)).alias(name)
                for name, field in detail_fields.items()
            ),
            when(succeeded, "ok").otherwise("error").alias("status"),
            "error",
        )
    )


def meta_accounts(listings: DataFrame) -> DataFrame:
    """Deduplicate owned and client Meta accounts, preferring the client listing. `first_seen` breaks ties on name."""
    listing_order = struct((col("listing") == "client").alias("is_client"), "row_id")
    details = struct(
        first_non_empty("name", "business_name").alias("name"),
        account_status_label("account_status").alias("status"),
        null_to_empty("currency").alias("currency"),
        col("listing").alias("ownership"),
    )
    return (
        _filter_listings(listings, "meta", "owned", "client")
        .withColumn(
            "account_id", normalize_meta_account_id(first_non_empty("account_id", "id"))
        )
        .where("account_id != ''")
        .groupBy(*PLATFORM_ACCOUNT_KEY)
        .agg(
            max_by(details, listing_order).alias("details"),
            F.min(listing_order).alias("first_seen"),
        )
        .select(*PLATFORM_ACCOUNT_KEY, "details.*", "first_seen")
    )


def linkedin_accounts(listings: DataFrame) -> DataFrame:
    """Return all listed LinkedIn accounts, including duplicates and empty IDs."""
    return listings.where(col("platform") == "linkedin").select(
        "platform",
        "row_id",
        normalize_linkedin_account_id("id").alias("account_id"),
        first_non_empty("name", "reference").alias("name"),
        *(
            null_to_empty(name).alias(name)
            for name in ("status", "currency", "account_type")
        ),
    )


def find_account_id_variants(df: DataFrame) -> DataFrame:
    """Return each distinct raw ad account ID with its normalized ID, API ID and the account's variant count."""
    variants = (
        df.where(col("platform").isin(*AD_SOURCES))
        .select("platform", col("account_id").alias("raw_id"))
        .distinct()
        .withColumn("account_id", normalize_account_id("platform", "raw_id"))
    )
    counts = variants.groupBy(*PLATFORM_ACCOUNT_KEY).agg(count("*").alias("spellings"))
    return join_summary(variants, counts, PLATFORM_ACCOUNT_KEY).select(
        "platform",
        "raw_id",
        "account_id",
        to_api_account_id(*PLATFORM_ACCOUNT_KEY).alias("api_id"),
        "spellings",
    )


def audit_accounts(
    accounts: DataFrame, listings: DataFrame, metrics: DataFrame, date_range: DateRange
) -> DataFrame:
    """Return an audit finding for every ad account in the registry, platform listings or warehouse.

    The three inputs are unioned and aggregated rather than joined, so duplicates cannot cause join fan-out.
    """
    directory_builders = (accessible_google_accounts, meta_accounts, linkedin_accounts)
    account_records = union_by_name(
        accounts.select(*PLATFORM_ACCOUNT_KEY, "client_key"),
        metrics.where(col("source").isin(*AD_SOURCES)).select(
            col("source").alias("platform"),
            "account_id",
            when(date_range.holds("metric_date"), col("spend")).alias("spend"),
        ),
        *(
            builder(listings).select(*PLATFORM_ACCOUNT_KEY, lit(True).alias("listed"))
            for builder in directory_builders
        ),
    )
    per_client = (
        account_records.where("account_id != ''")
        .groupBy(*PLATFORM_ACCOUNT_KEY, "client_key")
        .agg(F.sum("spend").alias("spend"), F.max("listed").alias("listed"))
    )
    per_account = per_client.groupBy(*PLATFORM_ACCOUNT_KEY).agg(
        sort_array(collect_list("client_key")).alias("client_keys"),
        (count("listed") > 0).alias("listed"),
        null_to_zero(F.sum("spend")).alias("spend"),
    )
    client_count = size("client_keys")
    finding = (
        when(client_count == 0, "unassigned")
        .when(~col("listed"), "not_listed")
        .when(client_count > 1, "shared")
    )
    return per_account.withColumn("finding", finding.otherwise("ok"))
