"""Response cache that serves identical requests without calling the platform again."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat, greatest, lit, sha2, when

from spendloom.functions.dates import add_seconds
from spendloom.functions.documents import with_canonical_json
from spendloom.functions.measures import null_to_zero
from spendloom.primitives.joins import join_summary
from spendloom.primitives.picking import last_per_key

DEFAULT_TTL_SECONDS = 3600

SNAPSHOT_KEY = ("route", "request_key")
SNAPSHOT_ORDER = ("created_at", "request_id")


def with_fingerprint(requests: DataFrame) -> DataFrame:
    """Add `canonical_json` and `request_key`, a hash of the route and that JSON. Both are null if parsing fails."""
    canonical = with_canonical_json(requests, "canonical_json", "request_json")
    request_key = sha2(concat("route", lit(":"), "canonical_json"), 256)
    return canonical.withColumn("request_key", request_key)


def filter_cacheable_requests(fingerprinted: DataFrame) -> DataFrame:
    """Return the successful requests whose JSON could be parsed."""
    return fingerprinted.where("status = 'ok' AND canonical_json IS NOT NULL")


def get_latest_snapshots(
    fingerprinted: DataFrame, default_ttl: int = DEFAULT_TTL_SECONDS
) -> DataFrame:
    """Return the latest successful response for each distinct request, with its expiration time."""
    ttl_seconds = greatest(coalesce("ttl_seconds", lit(default_ttl)), lit(0))
    responses = filter_cacheable_requests(fingerprinted).select(
        *SNAPSHOT_KEY,
        "request_id",
        "canonical_json",
        "response_json",
        null_to_zero("row_count").alias("row_count"),
        col("requested_at").alias("created_at"),
        add_seconds("requested_at", ttl_seconds).alias("expires_at"),
    )
    return last_per_key(responses, SNAPSHOT_KEY, SNAPSHOT_ORDER)


def look_up_cached_responses(
    snapshots: DataFrame, fingerprinted: DataFrame, now: datetime
) -> DataFrame:
    """Label each parseable request 'fresh', 'stale' or 'missing', and attach the cached response if it is fresh."""
    is_fresh = col("expires_at") > lit(now)
    cache_entries = snapshots.select(
        *SNAPSHOT_KEY,
        when(is_fresh, "fresh").otherwise("stale").alias("state"),
        "expires_at",
        *(
            when(is_fresh, col(name)).alias(name)
            for name in ("response_json", "row_count")
        ),
    )
    requests = fingerprinted.dropna(subset="request_key").select(
        "request_id", *SNAPSHOT_KEY
    )
    joined = join_summary(requests, cache_entries, SNAPSHOT_KEY, "left").fillna(
        {"state": "missing"}
    )
    return joined.select("request_id", *cache_entries.columns)


def requests_to_fetch(
    snapshots: DataFrame, fingerprinted: DataFrame, now: datetime
) -> DataFrame:
    """Return the distinct parseable requests whose snapshot is missing or expired."""
    requests = (
        fingerprinted.dropna(subset="request_key")
        .select(*SNAPSHOT_KEY, "canonical_json")
        .distinct()
    )
    return requests.join(
        snapshots.where(col("expires_at") > lit(now)), list(SNAPSHOT_KEY), "left_anti"
    )
