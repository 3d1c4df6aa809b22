"""Assemble raw report pages into pulls.

A pull is the response to one report request and may span many pages. Pages can be late, duplicated, truncated or missing,
so each pull is validated as a whole, and only valid pulls contribute metrics. Pulls overlap and are never summed.
"""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    get,
    lit,
    min_by,
    posexplode,
    shiftleft,
    struct,
    when,
    xxhash64,
)

from spendloom.functions.dates import start_of_day
from spendloom.functions.ids import normalize_account_id
from spendloom.functions.measures import MEASURES
from spendloom.functions.presets import DateRange
from spendloom.functions.text import first_non_empty
from spendloom.primitives.ordering import OrderedGroups
from spendloom.primitives.picking import first_per_key, last_per_key
from spendloom.primitives.scans import parallelize_scan
from spendloom.primitives.scratch import stage
from spendloom.sources.report_bodies import FORMATS, BodyFormat, with_parsed_rows

# Request metadata, repeated on every page of a pull.
REQUEST_COLUMNS = (
    "platform",
    "resource",
    "account_id",
    "range_start",
    "range_end",
    "fetched_at",
    "page_count",
    "conversions_supported",
)

# Identifies a report. Each report level is a separate resource with its own pulls.
REPORT_KEY = ("account_id", "range_start", "range_end")

PAGE_KEY = ("pull_id", "page_no")
PULL_ORDER = ("fetched_at", "pull_id")


@dataclass(frozen=True)
class PullFilter:
    """A filter for the pulls a job needs. It uses only page metadata, so excluded bodies are never parsed.

    A pull's date range must exactly match one of `ranges` and intersect `overlapping`. `accounts` are normalized first.
    Omitted criteria match all pulls.
    """

    platforms: Sequence[str] | None = None
    resources: Sequence[str] | None = None
    ranges: Sequence[DateRange] | None = None
    overlapping: DateRange | None = None
    accounts: str | Sequence[str] | None = None
    fetched_since: date | None = None

    def condition(self) -> Column:
        """Build the predicate that selects matching pages."""
        start = col("range_start")
        end = col("range_end")
        conditions = [lit(True)]
        if self.platforms:
            conditions.append(col("platform").isin(*self.platforms))
        if self.resources:
            conditions.append(col("resource").isin(*self.resources))
        if self.ranges:
            conditions.append(
                reduce(
                    operator.or_,
                    (
                        (start == period.start) & (end == period.end)
                        for period in self.ranges
                    ),
                )
            )
        if self.overlapping:
            conditions.append(
                (start <= self.overlapping.end) & (end >= self.overlapping.start)
            )
        if self.accounts:
            raw_ids = (
                [self.accounts] if isinstance(self.accounts, str) else self.accounts
            )
            normalized_ids = (
                normalize_account_id("platform", lit(account)) for account in raw_ids
            )
            conditions.append(
                normalize_account_id("platform", "account_id").isin(*normalized_ids)
            )
        if self.fetched_since:
            conditions.append(col("fetched_at") >= start_of_day(self.fetched_since))
        return reduce(operator.and_, conditions)


@dataclass(frozen=True)
class Pulls:
    """The deduplicated pages of a set of pulls, each with its body parsed into the `rows` array."""

    pages: DataFrame

    def selected(self, pull_filter: PullFilter) -> "Pulls":
        """Return the pulls that match the filter."""
        return Pulls(self.pages.where(pull_filter.condition()))

    def only(self, platform: str, *resources: str) -> "Pulls":
        """Return the pulls for the given platform and resources."""
        return self.selected(PullFilter([platform], resources))

    def verdicts(self) -> DataFrame:
        """Return one row per pull with its request metadata and `verdict`: the first failed validation check, or 'good'."""
        is_failed = col("status") != "ok"
        is_expected_page = col("page_no").between(1, col("page_count"))
        verdict = (
            when(bool_or(is_failed), "failed")
            .when(count_if(is_expected_page) < col("page_count"), "incomplete")
            .when(bool_or("malformed"), "malformed")
            .when(bool_or("bad_measure"), "bad_measure")
            .otherwise("good")
        )
        return (
            self.pages.groupBy("pull_id", *REQUEST_COLUMNS)
            .agg(
                count("*").alias("pages"),
                verdict.alias("verdict"),
                min_by("error", when(is_failed, col("page_no"))).alias("error"),
                F.sum("row_count").alias("row_count"),
            )
            .withColumn("row_count", when(is_valid_pull(), col("row_count")))
        )

    def good(self) -> DataFrame:
        """Return the validation results for valid pulls."""
        return self.verdicts().where(is_valid_pull())

    def set_aside(self) -> DataFrame:
        """Return the validation results for invalid pulls."""
        return self.verdicts().where(~is_valid_pull()).drop("row_count")

    def latest(self) -> DataFrame:
        """Return the latest pull for each request, valid or not."""
        return last_per_key(
            self.verdicts(), [*REPORT_KEY, "platform", "resource"], PULL_ORDER
        )

    def current(self) -> DataFrame:
        """Return the latest valid pull for each request."""
        return last_per_key(
            self.good(), [*REPORT_KEY, "platform", "resource"], PULL_ORDER
        )

    def unjudged_rows(self) -> DataFrame:
        """Return the report rows of all pulls, valid or not, with request metadata. `arrival` orders rows within a pull.

        Aggregating these by `pull_id` before joining to the relevant pulls avoids shuffling whole pages.
        """
        return _explode_page_rows(self.pages)

    def rows_of(self, pulls_df: DataFrame, *extra_cols: str) -> DataFrame:
        """Return the report rows of the pulls in `pulls_df`, as in `unjudged_rows`, plus `extra_cols` from `pulls_df`."""
        pages = self.pages.where(col("row_count") > 0).join(
            pulls_df.select("pull_id", *extra_cols), "pull_id"
        )
        return _explode_page_rows(pages, *extra_cols)

    def first_rows(self) -> DataFrame:
        """Return the measures from the first row of each non-empty pull, valid or not."""
        pages = self.pages.where(col("row_count") > 0).select(
            "pull_id", "page_no", get("rows", 0).alias("row")
        )
        return first_per_key(pages, ["pull_id"], ["page_no"]).select(
            "pull_id", *(f"row.{name}" for name in MEASURES)
        )

    def numbered_rows(self) -> DataFrame:
        """Return the rows of valid pulls, numbered across each pull's pages as `row_no`. Only page sizes are sorted."""
        page_sizes = OrderedGroups.of(
            self.pages.select(*PAGE_KEY, "row_count"), ["pull_id"], ["page_no"]
        )
        offsets = page_sizes.with_total_before("before", col("row_count")).rows.join(
            self.good(), "pull_id", "left_semi"
        )
        rows = _explode_page_rows(
            self.pages.join(offsets.drop("row_count"), list(PAGE_KEY)), "before"
        )
        return rows.withColumn("row_no", col("before") + col("place") + 1)


def _explode_page_rows(pages: DataFrame, *extra_cols: str) -> DataFrame:
    passthrough_cols = ("pull_id", *REQUEST_COLUMNS, *extra_cols)
    rows = pages.select(
        *passthrough_cols, "page_no", posexplode("rows").alias("place", "row")
    )
    arrival_order = shiftleft(col("page_no").cast("bigint"), 32) + col("place")
    return rows.select(
        *passthrough_cols, "place", arrival_order.alias("arrival"), "row.*"
    )


def is_valid_pull() -> Column:
    """Return whether `verdict` marks a valid pull. A null verdict evaluates to false."""
    return col("verdict").eqNullSafe("good")


def failure_message() -> Column:
    """Build the error message for an invalid or missing pull from `verdict` and `error`; null for a valid pull."""
    verdict_message = concat(lit("The latest pull was set aside: "), "verdict")
    return when(
        ~is_valid_pull(),
        first_non_empty(
            "error", verdict_message, lit("No pull has landed for this date range")
        ),
    )


def assemble_pulls(
    pages: DataFrame,
    *filters: PullFilter,
    fields: Sequence[str] = (),
    formats: Mapping[str, BodyFormat] = FORMATS,
    skipped: DataFrame | None = None,
) -> Pulls:
    """Assemble and validate the pulls that match any filter (all pulls by default), parsing each page once.

    `fields` lists the row fields to keep in addition to the measures. `formats` can override a platform's conversion rules.
    `skipped` holds the accounts to exclude, as returned by `build_broadcast_exclusions`.
    """
    return Pulls(
        stage(_parse_and_deduplicate_pages(pages, filters, fields, formats, skipped))
    )


def judge_pulls(
    pages: DataFrame, *filters: PullFilter, formats: Mapping[str, BodyFormat] = FORMATS
) -> DataFrame:
    """Return only the validation results of `assemble_pulls`, without materializing report rows."""
    return stage(
        Pulls(_parse_and_deduplicate_pages(pages, filters, (), formats)).verdicts()
    )


def _parse_and_deduplicate_pages(
    pages: DataFrame,
    filters: Sequence[PullFilter],
    fields: Sequence[str],
    formats: Mapping[str, BodyFormat],
    skipped: DataFrame | None = None,
) -> DataFrame:
    """Parse bodies in the scan stage, then drop redelivered pages, so that only the narrow parsed pages are shuffled."""
    filters = filters or [PullFilter()]
    required_formats = {
        name: formats[name]
        for pull_filter in filters
        for name in pull_filter.platforms or formats
    }
    predicate = reduce(
        operator.or_, (pull_filter.condition() for pull_filter in filters)
    )
    if all(f.ranges or f.overlapping or f.fetched_since or f.accounts for f in filters):
        pages = _filter_to_pull_id_range(pages, predicate)
    selected = (
        _with_first_page_request(pages)
        .where(predicate)
        .select(*PAGE_KEY, *REQUEST_COLUMNS, "status", "error", "body")
    )
    normalized = parallelize_scan(selected, *PAGE_KEY).withColumn(
        "account_id", normalize_account_id("platform", "account_id")
    )
    if skipped is not None:
        normalized = normalized.join(skipped, "account_id", "left_anti")
    return with_parsed_rows(normalized, required_formats, fields).dropDuplicates(
        list(PAGE_KEY)
    )


def _filter_to_pull_id_range(pages: DataFrame, predicate: Column) -> DataFrame:
    """Filter to the `pull_id` range of the pages matching `predicate`, which includes all pages of their pulls.

    IDs increase over time, so the range lets later scans skip unrelated history, as `predicate` does for this scan.
    """
    min_id, max_id = (
        pages.where(predicate).agg(F.min("pull_id"), F.max("pull_id")).first()
    )
    return pages.where(col("pull_id").between(min_id, max_id))


def _with_first_page_request(pages: DataFrame) -> DataFrame:
    """Overwrite each page's request metadata with that of its pull's lowest-numbered page.

    Conflicts are rare and can be detected from the request columns alone. If there are none, the pages are returned
    unchanged, which preserves predicate pushdown on the request columns.
    """
    request_hash = xxhash64(*REQUEST_COLUMNS)
    conflicts = (
        pages.groupBy("pull_id")
        .agg((F.min(request_hash) != F.max(request_hash)).alias("differ"))
        .where("differ")
    )
    if conflicts.isEmpty():
        return pages
    request = struct(*REQUEST_COLUMNS)
    conflicting_pages = pages.join(conflicts, "pull_id", "left_semi")
    first_page_requests = conflicting_pages.groupBy("pull_id").agg(
        min_by(request, "page_no").alias("held")
    )
    return (
        pages.join(stage(first_page_requests), "pull_id", "left")
        .withColumn("held", coalesce("held", request))
        .select(
            *(name for name in pages.columns if name not in REQUEST_COLUMNS), "held.*"
        )
    )
