"""Parse LinkedIn metadata API responses into entity records, search results, creatives and media.

A response is usable if its call succeeded and its body is a JSON object. When a request has several responses, the
latest takes precedence, so a failure supersedes an earlier success.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    create_map,
    explode,
    posexplode_outer,
    struct,
    transform,
    try_variant_get,
    when,
)

from spendloom.functions.documents import with_typed_json
from spendloom.functions.ids import normalize_linkedin_account_id
from spendloom.functions.linkedin import (
    extract_creative_media_urns,
    extract_media_urns,
    parse_schedule_date,
)
from spendloom.functions.text import (
    first_non_empty,
    null_to_empty,
    extract_urn_id,
    trim_whitespace,
)
from spendloom.primitives.picking import last_per_key

ENTITY_KINDS = ("campaign_group", "campaign", "creative")
RECORD_KEY = ("account_id", "kind", "id")
SCHEDULE_COLUMNS = ("run_schedule_start", "run_schedule_end")

# Campaign group search scopes, in fallback order.
ACCOUNT_SCOPES = ("account", "global_account")
CROSS_ACCOUNT_SCOPES = ("global_all", "global_active")

# Fields that may reference a campaign's group, in order of precedence.
_GROUP_FIELDS = ("campaignGroup", "associatedCampaignGroup", "campaignGroupUrn")

_ENTITY_SCHEMA = """struct<
    id string, account string, name string, status string, intendedStatus string, campaign string,
    campaignGroup string, associatedCampaignGroup string, campaignGroupUrn string,
    runSchedule struct<start variant, end variant>>"""
_CREATIVE_SCHEMA = """struct<
    id string, name string, intendedStatus string, campaign string,
    content map<string, variant>, inlineContent map<string, variant>>"""
_RESPONSE_COLUMNS = ("response_id", "account_id", "kind", "entity_key", "usable")


def _parse_responses(
    responses: DataFrame, kinds: Sequence[str], schema: str
) -> DataFrame:
    filtered_df = responses.where(col("kind").isin(*kinds))
    return with_typed_json(
        filtered_df, "document", when(col("status") == "ok", col("body")), schema
    ).select(
        "response_id",
        normalize_linkedin_account_id("account_id").alias("account_id"),
        "kind",
        "entity_key",
        col("document").isNotNull().alias("usable"),
        "document",
    )


def resolve_lookups(parsed_df: DataFrame) -> DataFrame:
    """Return the latest response for each lookup, dropping lookups whose latest response is unusable."""
    return (
        last_per_key(parsed_df, ["account_id", "kind", "entity_key"], ["response_id"])
        .where("usable")
        .drop("usable")
    )


def _name_and_status_columns(entity: Column) -> list[Column]:
    return [
        null_to_empty(entity["name"]).alias("name"),
        null_to_empty(entity["status"]).alias("status"),
    ]


def _schedule_columns(entity: Column) -> list[Column]:
    return [
        parse_schedule_date(entity["runSchedule"][bound]).alias(f"run_schedule_{bound}")
        for bound in ("start", "end")
    ]


def parse_entity_candidates(
    responses: DataFrame, kinds: Sequence[str] = ENTITY_KINDS, schedules: bool = True
) -> DataFrame:
    """Parse every version of each group, campaign and creative from single and batch lookups, including failures."""
    kind, entity = col("kind"), col("entity")
    is_batch = kind == "group_batch"
    lookups = responses.where(is_batch | (col("entity_key") != ""))
    parsed_df = _parse_responses(
        lookups,
        [*kinds, "group_batch"] if "campaign_group" in kinds else kinds,
        "variant",
    )
    entity_map = when(
        is_batch,
        try_variant_get("document", "$.results", f"map<string, {_ENTITY_SCHEMA}>"),
    ).otherwise(create_map("entity_key", col("document").try_cast(_ENTITY_SCHEMA)))
    parent_id = (
        when(
            kind == "campaign",
            first_non_empty(*(extract_urn_id(entity[name]) for name in _GROUP_FIELDS)),
        )
        .when(kind == "creative", extract_urn_id(entity["campaign"]))
        .otherwise("")
    )
    return parsed_df.select(
        "account_id", "kind", "response_id", explode(entity_map).alias("id", "entity")
    ).select(
        "account_id",
        when(is_batch, "campaign_group").otherwise(kind).alias("kind"),
        "id",
        "response_id",
        *_name_and_status_columns(entity),
        null_to_empty(entity["intendedStatus"]).alias("intended_status"),
        parent_id.alias("parent_id"),
        *(_schedule_columns(entity) if schedules else []),
        (is_batch | entity.isNotNull()).alias("usable"),
    )


def get_entity_records(
    responses: DataFrame, kinds: Sequence[str] = ENTITY_KINDS, schedules: bool = True
) -> DataFrame:
    """Return the current records for each account's groups, campaigns and creatives, linked by `parent_id`."""
    candidates = parse_entity_candidates(responses, kinds, schedules)
    return (
        last_per_key(candidates, RECORD_KEY, ["response_id"])
        .where("usable")
        .drop("usable")
    )


def parse_group_searches(responses: DataFrame) -> DataFrame:
    """Return the latest campaign group search per account and scope, if usable, with its results in the `groups` array."""

    def build_group_struct(item: Column) -> Column:
        ids = (
            extract_urn_id(item["id"]).alias("id"),
            extract_urn_id(item["account"]).alias("owner"),
        )
        return struct(*ids, *_name_and_status_columns(item), *_schedule_columns(item))

    in_scope_df = responses.where(
        col("entity_key").isin(*ACCOUNT_SCOPES, *CROSS_ACCOUNT_SCOPES)
    )
    parsed_df = _parse_responses(
        in_scope_df, ["group_search"], f"struct<elements array<{_ENTITY_SCHEMA}>>"
    )
    groups = coalesce(transform("document.elements", build_group_struct), array())
    resolved_df = resolve_lookups(
        parsed_df.select(*_RESPONSE_COLUMNS, groups.alias("groups"))
    )
    return resolved_df.select("account_id", col("entity_key").alias("scope"), "groups")


def _build_creative_struct(item: Column, media: bool) -> Column:
    fields = {
        "creative_id": extract_urn_id(item["id"]),
        "creative_name": null_to_empty(item["name"]),
        "creative_status": null_to_empty(item["intendedStatus"]),
        "campaign_id": extract_urn_id(item["campaign"]),
    }
    if media:
        fields["urns"] = extract_creative_media_urns(item)
        fields["post"] = null_to_empty(
            trim_whitespace(item["content"]["reference"].try_cast("string"))
        )
    return struct(*(value.alias(name) for name, value in fields.items()))


def parse_creative_responses(responses: DataFrame, media: bool) -> DataFrame:
    """Parse each single-creative response into `creative`. With `media`, include its media URNs and referenced post."""
    parsed_df = _parse_responses(responses, ["creative"], _CREATIVE_SCHEMA)
    return parsed_df.select(
        *_RESPONSE_COLUMNS,
        _build_creative_struct(col("document"), media).alias("creative"),
    )


def parse_creative_listings(responses: DataFrame, media: bool) -> DataFrame:
    """Explode listings into one row per `creative`, indexed within its page by `place`. Empty pages yield a null item."""
    parsed_df = _parse_responses(
        responses, ["creative_list"], f"struct<elements array<{_CREATIVE_SCHEMA}>>"
    )
    page_cols = ("account_id", "response_id", "usable")
    items = parsed_df.select(
        *page_cols, posexplode_outer("document.elements").alias("place", "item")
    )
    return items.select(
        *page_cols,
        "place",
        _build_creative_struct(col("item"), media).alias("creative"),
    )


def parse_post_responses(responses: DataFrame) -> DataFrame:
    """Parse each post response, extracting media URNs from anywhere in its body into `urns`."""
    parsed_df = _parse_responses(
        responses, ["post", "ugc_post"], "map<string, variant>"
    )
    return parsed_df.select(
        *_RESPONSE_COLUMNS, extract_media_urns(col("document")).alias("urns")
    )


def parse_media_assets(responses: DataFrame) -> DataFrame:
    """Return the download and thumbnail URLs from each account's video and image lookups."""
    parsed_df = _parse_responses(
        responses, ["video", "image"], "struct<downloadUrl string, thumbnail string>"
    )
    return resolve_lookups(parsed_df).select(
        "account_id",
        col("kind").alias("media_type"),
        col("entity_key").alias("urn"),
        col("document.downloadUrl").alias("download_url"),
        "document.thumbnail",
    )
