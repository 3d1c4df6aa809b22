"""Constants and defaults shared by all jobs."""

import os

AD_SOURCES = ("google", "meta", "linkedin")
SOURCES = (*AD_SOURCES, "ga4")

# Default table locations for clients whose registry entry omits them. Override per deployment with environment variables.
DEFAULT_PROJECT = os.environ.get("SPENDLOOM_PROJECT") or "agency-main"
DEFAULT_DATASETS = {
    "google": os.environ.get("SPENDLOOM_GOOGLE_DATASET") or "warehouse_google_ads",
    "meta": os.environ.get("SPENDLOOM_META_DATASET") or "warehouse_meta",
    "linkedin": os.environ.get("SPENDLOOM_LINKEDIN_DATASET") or "warehouse_linkedin",
}
DEFAULT_EVENT_DATASET = (
    os.environ.get("SPENDLOOM_EVENT_DATASET") or "analytics_814142135"
)

# Maximum length of the error message in an outcome row.
MAX_ERROR_LENGTH = 500

# Streaming jobs accept late events that arrive within this many days, including the event date.
LOOK_BACK_DAYS = 7
