"""YouTube video id extraction and URL construction."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_extract

from spendloom.functions.text import ColumnOrName, non_empty, trim_whitespace

# Hosts of full and shortened video URLs, each with the placeholder domain used in anonymized exports.
LONG_HOSTS = ("youtube.com", "tube.example")
SHORT_HOSTS = ("youtu.be", "tu.example")

# YouTube's public URL templates.
LINK_FORMATS = {
    "youtube_watch_url": "https://www.youtube.com/watch?v={}",
    "youtube_embed_url": "https://www.youtube.com/embed/{}",
    "youtube_thumbnail_url": "https://img.youtube.com/vi/{}/hqdefault.jpg",
}

_VIDEO_ID_PATTERN = "[A-Za-z0-9_-]{11}"
_URL_PREFIX_PATTERNS = (
    *(
        re.escape(host) + path
        for host in LONG_HOSTS
        for path in ("/embed/", "/shorts/", r"/watch\?[^\n]*v=")
    ),
    *(re.escape(host) + "/" for host in SHORT_HOSTS),
)


def video_id(url_or_id: ColumnOrName) -> Column:
    """Extract the video id from a bare id or a watch, embed, shorts or shortened URL. Return null if there is none."""
    return non_empty(
        regexp_extract(
            trim_whitespace(url_or_id),
            rf"(?:\A(?={_VIDEO_ID_PATTERN}\z)|{'|'.join(_URL_PREFIX_PATTERNS)})({_VIDEO_ID_PATTERN})",
            1,
        )
    )


def build_video_urls(video_id_col: ColumnOrName) -> dict[str, Column]:
    """Build a video's watch, embed and thumbnail URLs, keyed by column name. Each is null if the id is null."""
    template_parts = {
        name: template.split("{}") for name, template in LINK_FORMATS.items()
    }
    return {
        name: concat(lit(prefix), video_id_col, lit(suffix))
        for name, (prefix, suffix) in template_parts.items()
    }
