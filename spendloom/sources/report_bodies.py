"""Parse each platform's report body into rows with a common set of measures."""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import ClassVar, Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    exists,
    lit,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import StructType

from spendloom.functions import linkedin
from spendloom.functions.dates import parse_iso_date, parse_date_prefix
from spendloom.functions.documents import (
    JsonDocument,
    first_present_value,
    with_parsed_json,
)
from spendloom.functions.evaluation import bind_once
from spendloom.functions.ids import select_by_source
from spendloom.functions.measures import (
    MEASURES,
    TOTAL_DECIMAL_TYPE,
    amount,
    parse_amount_micros,
    parse_count,
)
from spendloom.functions.meta import ConversionActionRules
from spendloom.functions.text import null_to_empty, trim_whitespace

_ACTIONS_SCHEMA = "array<struct<action_type string, value string>>"


class BodyFormat(Protocol):
    """The format of one platform's report page body."""

    list_key: str | None
    """The JSON key that holds the array of rows, or None if the body is a top-level array."""

    row_schema: str

    def columns(self, row: Column) -> dict[str, Column]:
        """Parse a raw row into typed columns, keyed by name. Unparseable measures are null."""


@dataclass(frozen=True)
class GoogleFormat:
    """A top-level array of nested rows, with cost in micros of the account's currency."""

    list_key: ClassVar[None] = None
    row_schema: ClassVar[
        str
    ] = """struct<
        campaign struct<id string, name string>, segments struct<date string>,
        customer struct<descriptive_name string>,
        metrics struct<
            impressions string, clicks string, conversions string, conversions_value string, cost_micros string>>"""

    def columns(self, row: Column) -> dict[str, Column]:
        metrics = row["metrics"]
        return {
            "metric_date": parse_iso_date(trim_whitespace(row["segments"]["date"])),
            "campaign_id": row["campaign"]["id"],
            "campaign_name": row["campaign"]["name"],
            "descriptive_name": row["customer"]["descriptive_name"],
            "cost_micros": parse_count(metrics["cost_micros"]),
            "spend": parse_amount_micros(metrics["cost_micros"]),
            "clicks": parse_count(metrics["clicks"]),
            "impressions": parse_count(metrics["impressions"]),
            "conversions": amount(metrics["conversions"]),
            "conversion_value": amount(metrics["conversions_value"]),
        }


@dataclass(frozen=True)
class GoogleRawJsonFormat:
    """Like `GoogleFormat`, but also keeps each full row as a JSON string in `landed`."""

    list_key: ClassVar[None] = None
    row_schema: ClassVar[str] = "map<string, variant>"

    def columns(self, row: Column) -> dict[str, Column]:
        schema = StructType.fromDDL(GoogleFormat.row_schema)
        typed_fields = (
            row[field.name].try_cast(field.dataType).alias(field.name)
            for field in schema
        )
        return GoogleFormat().columns(struct(*typed_fields)) | {"landed": to_json(row)}


@dataclass(frozen=True)
class MetaFormat:
    """Flat insights rows under `data`, with conversions derived from arrays of actions."""

    action_rules: ConversionActionRules = ConversionActionRules()

    list_key: ClassVar[str] = "data"
    row_schema: ClassVar[
        str
    ] = f"""struct<
        date_start string, campaign_id string, campaign_name string, adset_id string, adset_name string,
        spend string, clicks string, impressions string, actions {_ACTIONS_SCHEMA}, action_values {_ACTIONS_SCHEMA}>"""

    def columns(self, row: Column) -> dict[str, Column]:
        return {
            "metric_date": parse_date_prefix(row["date_start"]),
            **{
                name: null_to_empty(row[name])
                for name in ("campaign_id", "campaign_name", "adset_id", "adset_name")
            },
            "actions": row["actions"],
            "action_values": row["action_values"],
            "spend": amount(row["spend"]),
            "clicks": parse_count(row["clicks"]),
            "impressions": parse_count(row["impressions"]),
            "conversions": self.action_rules.total(row["actions"]),
            "conversion_value": self.action_rules.total(row["action_values"]),
        }


@dataclass(frozen=True)
class LinkedInFormat:
    """Analytics rows under `elements`. Cost and conversion field names vary by API version."""

    conversion_fields: Sequence[str] = linkedin.CONVERSION_FIELDS

    list_key: ClassVar[str] = "elements"

    @property
    def row_schema(self) -> str:
        date_ddl = "year string, month string, day string"
        strings = (
            f"{name} string"
            for name in ("clicks", "impressions", *self.conversion_fields)
        )
        variants = (
            f"{name} variant"
            for name in (*linkedin.COST_FIELDS, *linkedin.VALUE_FIELDS)
        )
        fields = (
            "pivotValues array<string>",
            f"dateRange struct<start struct<{date_ddl}>, {date_ddl}>",
            *strings,
            *variants,
        )
        return f"struct<{', '.join(fields)}>"

    def columns(self, row: Column) -> dict[str, Column]:
        conversions = reduce(
            operator.add, (amount(row[name]) for name in self.conversion_fields), lit(0)
        )
        return {
            "metric_date": linkedin.parse_analytics_date(row["dateRange"]),
            "pivot_values": coalesce(array_compact(row["pivotValues"]), array()),
            "spend": bind_once(
                first_present_value(*(row[name] for name in linkedin.COST_FIELDS)),
                amount,
            ),
            "clicks": parse_count(row["clicks"]),
            "impressions": parse_count(row["impressions"]),
            "conversions": conversions.try_cast(TOTAL_DECIMAL_TYPE),
            "conversion_value": bind_once(
                first_present_value(*(row[name] for name in linkedin.VALUE_FIELDS)),
                amount,
            ),
        }


FORMATS: Mapping[str, BodyFormat] = {
    "google": GoogleFormat(),
    "meta": MetaFormat(),
    "linkedin": LinkedInFormat(),
}


def with_parsed_rows(
    pages: DataFrame, formats: Mapping[str, BodyFormat], fields: Sequence[str]
) -> DataFrame:
    """Replace each page's body with `rows`, an array of structs of `fields` and the measures, parsing the JSON once.

    Also adds `row_count`, `malformed` (the body does not match its platform's format) and `bad_measure` (a measure
    cannot be parsed). Fields that a platform does not provide are null.
    """

    def parse_body(body: JsonDocument) -> Column:
        return select_by_source(
            "platform",
            {name: _parse_rows(body, fmt, fields) for name, fmt in formats.items()},
        )

    def has_invalid_measure(row: Column) -> Column:
        return reduce(operator.or_, (row[name].isNull() for name in MEASURES))

    validation_cols = {
        "row_count": array_size("rows"),
        "malformed": coalesce(exists("rows", lambda row: row.isNull()), lit(True)),
        "bad_measure": exists("rows", has_invalid_measure),
    }
    return (
        with_parsed_json(pages, "rows", "body", parse_body)
        .drop("body")
        .withColumns(validation_cols)
    )


def _parse_rows(
    body: JsonDocument, body_format: BodyFormat, fields: Sequence[str]
) -> Column:
    """Parse the body into typed rows, or null if it lacks the expected array. Non-object elements become null."""

    def parse_row(row: Column) -> Column:
        columns = body_format.columns(row)
        selected_cols = (
            columns.get(name, lit(None)).alias(name) for name in (*fields, *MEASURES)
        )
        return when(row.isNotNull(), struct(*selected_cols))

    key = body_format.list_key
    rows = body.get(f"array<{body_format.row_schema}>", key)
    if key:
        envelope = body.get(f"struct<{key} string>")
        rows = coalesce(
            rows, when(envelope.isNotNull() & envelope[key].isNull(), array())
        )
    return transform(rows, parse_row)
