"""Meta's conversion actions, account statuses and ad creatives."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    create_map,
    lit,
    lower,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from spendloom.functions.measures import TOTAL_DECIMAL_TYPE, amount
from spendloom.functions.text import ColumnOrName, as_column, null_to_empty

# Meta's account status codes.
ACCOUNT_STATUSES = {
    1: "ACTIVE",
    2: "DISABLED",
    3: "UNSETTLED",
    7: "PENDING_RISK_REVIEW",
    8: "PENDING_SETTLEMENT",
    9: "IN_GRACE_PERIOD",
    100: "PENDING_CLOSURE",
    101: "CLOSED",
}

# Action type substrings that indicate a conversion.
CONVERSION_HINTS = (
    "purchase",
    "lead",
    "complete_registration",
    "submit_application",
    "offsite_conversion",
    "onsite_conversion",
)

# Action type substrings that indicate engagement rather than a conversion.
ENGAGEMENT_HINTS = (
    "link_click",
    "landing_page_view",
    "page_engagement",
    "post_engagement",
    "video_view",
    "post_reaction",
    "comment",
    "like",
)


def _contains_any(text: Column, substrings: Sequence[str]) -> Column:
    return (
        text.rlike("|".join(map(re.escape, substrings))) if substrings else lit(False)
    )


@dataclass(frozen=True)
class ConversionActionRules:
    """Substring rules that classify an insight action as a conversion if its type matches `include` but not `exclude`."""

    include: Sequence[str] = CONVERSION_HINTS
    exclude: Sequence[str] = ENGAGEMENT_HINTS

    def treatment(self, action_type: ColumnOrName) -> Column:
        """Classify an action type as 'excluded', 'counted' or 'ignored'."""
        name = lower(action_type)
        return (
            when(_contains_any(name, self.exclude), "excluded")
            .when(_contains_any(name, self.include), "counted")
            .otherwise("ignored")
        )

    def total(self, actions: Column) -> Column:
        """Sum the values of the counted actions. Return 0 if there are none, and null if any of them is non-numeric."""

        def add_action(acc: Column, action: Column) -> Column:
            is_counted = self.treatment(action["action_type"]) == "counted"
            return when(
                is_counted, (acc + amount(action["value"])).try_cast(TOTAL_DECIMAL_TYPE)
            ).otherwise(acc)

        return aggregate(
            coalesce(actions, array()), lit(0).cast(TOTAL_DECIMAL_TYPE), add_action
        )


def account_status_label(code: ColumnOrName) -> Column:
    """Map an account status code to its label. Unknown codes are cast to string; null and 0 return ""."""
    code = as_column(code)
    labels = create_map(
        *(lit(item) for entry in ACCOUNT_STATUSES.items() for item in entry)
    )
    return coalesce(
        try_element_at(labels, code), when(code != 0, code.cast("string")), lit("")
    )


def extract_creative_media(creative: Column) -> Column:
    """Extract an ad creative's media as an array of (tier, video_id, name, thumbnail_url), or null if it has none.

    Only the first tier with media is used: the creative's own video (tier 1), its story video (2), its carousel card
    and asset feed videos (3), or its image (4). `name` and `thumbnail_url` default to "" unless that tier provides
    its own.
    """
    empty_string = lit("")

    def build_media(
        tier: int,
        video_id: Column,
        name: Column = empty_string,
        thumbnail_url: Column = empty_string,
    ) -> Column:
        fields = {
            "tier": lit(tier),
            "video_id": video_id,
            "name": name,
            "thumbnail_url": thumbnail_url,
        }
        return struct(*(value.alias(field) for field, value in fields.items()))

    def filter_videos(items: Column) -> Column:
        return F.filter(coalesce(items, array()), lambda item: item["video_id"] != "")

    story = creative["object_story_spec"]["video_data"]
    cards = filter_videos(
        creative["object_story_spec"]["link_data"]["child_attachments"]
    )
    feed_videos = filter_videos(creative["asset_feed_spec"]["videos"])
    card_and_feed_media = concat(
        transform(
            cards,
            lambda card: build_media(
                3, card["video_id"], name=null_to_empty(card["name"])
            ),
        ),
        transform(feed_videos, lambda video: build_media(3, video["video_id"])),
    )
    has_image = (creative["image_url"] != "") | (creative["thumbnail_url"] != "")
    return (
        when(creative["video_id"] != "", array(build_media(1, creative["video_id"])))
        .when(
            story["video_id"] != "",
            array(
                build_media(
                    2,
                    story["video_id"],
                    thumbnail_url=null_to_empty(story["image_url"]),
                )
            ),
        )
        .when(size(card_and_feed_media) > 0, card_and_feed_media)
        .when(has_image, array(build_media(4, empty_string)))
    )
