"""Strict JSON parsing.

JSON is parsed into a variant and then cast to a declared schema. Unlike parsing directly with the schema, the cast
confines a type mismatch to the affected field, and the variant distinguishes quoted from unquoted numbers.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    from_json,
    lit,
    map_entries,
    parse_json,
    regexp_extract_all,
    regexp_replace,
    replace,
    schema_of_variant,
    sort_array,
    struct,
    to_json,
    transform,
    try_variant_get,
    when,
    xxhash64,
)

from spendloom.functions.deep_json import (
    JSON_STRING_PATTERN,
    MAX_PRESERVED_DEPTH,
    flatten_deep_json,
    may_exceed_max_depth,
)
from spendloom.functions.evaluation import pushdown_barrier, bind_once
from spendloom.functions.text import ColumnOrName, as_column

# The parser's default limits reject valid documents. Only the nesting limit remains; deeper JSON is flattened first.
_PARSER_OPTIONS = {
    "maxStringLen": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
    "maxNestingDepth": str(MAX_PRESERVED_DEPTH + 3),
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

# Matches a JSON string, including the trailing colon if it is an object key.
_STRING_TOKEN = f"{JSON_STRING_PATTERN}:?"

# Match an integer that exceeds variant precision, and everything up to the next such integer outside a string.
_LONG_INTEGER = r"-?[1-9]\d{38,}+(?![.eE]|\s*:)"
_UP_TO_LONG_INTEGER = rf'\G((?:[^"\d-]++|{JSON_STRING_PATTERN}|(?!{_LONG_INTEGER})[\d-][\d.eE+-]*+)*+)({_LONG_INTEGER})'


@dataclass(frozen=True)
class JsonDocument:
    """A parsed JSON value, stored as the first element of a wrapper array because extracting it would copy it."""

    wrapped: Column

    def get(self, schema: str, field: str | None = None) -> Column:
        """Cast the value, or one of its fields, to `schema`. Return null if it is missing or incompatible."""
        return try_variant_get(
            self.wrapped, f"$[0].{field}" if field else "$[0]", schema
        )


def _unique_marker(text: ColumnOrName) -> Column:
    """Build a sentinel string from the text's own hash, so that it does not occur in the text."""
    return concat(lit("mark"), F.hex(xxhash64(text)))


@cache
def _parse_wrapped_json(column: str) -> Column:
    """Parse the column into `JsonDocument.wrapped` form, or null if invalid. Cached because the expression is large."""

    def parse_strict(text: Column) -> Column:
        # Spark stops parsing after the first value. Forcing it to read up to a sentinel detects trailing content.
        def parse_with_sentinel(value: Column) -> Column:
            wrapped_json = concat(
                lit("["), value, lit(',"'), _unique_marker(text), lit('"]')
            )
            return from_json(wrapped_json, "variant", _PARSER_OPTIONS)

        def validate_sentinel(wrapped: Column) -> Column:
            return when(
                try_variant_get(wrapped, "$[1]", "string") == _unique_marker(text),
                wrapped,
            )

        return bind_once(
            coalesce(
                parse_with_sentinel(text),
                parse_with_sentinel(
                    when(may_exceed_max_depth(text), flatten_deep_json(text))
                ),
            ),
            validate_sentinel,
        )

    return bind_once(col(column), parse_strict)


def with_parsed_json(
    df: DataFrame,
    output_col: str,
    text: ColumnOrName,
    extract: Callable[[JsonDocument], Column],
) -> DataFrame:
    """Parse `text` once and add the result of `extract` as a column. It is null unless `text` is exactly one JSON value.

    Duplicate object keys resolve to the last value. This enables `allowDuplicateKeys` for the whole session, because
    Spark would otherwise treat such documents as malformed.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    value = bind_once(
        _parse_wrapped_json(output_col),
        lambda wrapped: when(wrapped.isNotNull(), extract(JsonDocument(wrapped))),
    )
    return df.withColumn(output_col, as_column(text)).withColumn(
        output_col, pushdown_barrier(value)
    )


def with_typed_json(
    df: DataFrame, output_col: str, text: ColumnOrName, schema: str = "variant"
) -> DataFrame:
    """Add a column with `text` parsed as `schema`. It is null unless `text` is exactly one compatible JSON value."""
    return with_parsed_json(df, output_col, text, lambda document: document.get(schema))


def variant_to_number(value: Column, data_type: str = "double") -> Column:
    """Cast a variant to `data_type` if it is an unquoted number that fits the type; otherwise return null."""
    return when(
        schema_of_variant(value).rlike(r"\A(BIGINT|DECIMAL|DOUBLE)"),
        to_json(value).try_cast(data_type),
    )


def first_present_value(*values: Column) -> Column:
    """Return the first variant that is not null, "" or numeric 0, as a string. The string "0" counts as present."""

    def is_present(value: Column) -> Column:
        return ~to_json(value).isin("null", '""', "0", "0.0", "-0.0")

    return F.get(F.filter(array(*values), is_present), 0).try_cast("string")


def extract_string_values(value: Column, containing: str) -> Column:
    """Extract a variant's string values, at any depth, that contain the given substring. Object keys are ignored."""
    tokens = regexp_extract_all(to_json(value), lit(_STRING_TOKEN), 0)
    matches = F.filter(
        tokens, lambda token: token.contains(containing) & token.endswith('"')
    )
    return transform(matches, lambda token: parse_json(token).cast("string"))


def with_canonical_json(
    df: DataFrame, output_col: str, text: ColumnOrName
) -> DataFrame:
    """Add a JSON object's canonical form (sorted keys, no whitespace, minimal escaping), or null for any other input.

    Integers keep full precision: those too long for a variant are round-tripped as sentinel-delimited strings.
    """
    text, sentinel = as_column(text), _unique_marker(text)
    has_long_integer = text.rlike(r"\d{39}")
    prefix = concat(lit('"'), sentinel)
    suffix = concat(sentinel, lit('"'))
    quoted = regexp_replace(
        text, lit(_UP_TO_LONG_INTEGER), concat(lit("$1"), prefix, lit("$2"), suffix)
    )

    def unquote_long_integers(serialized: Column) -> Column:
        return when(
            has_long_integer, replace(replace(serialized, prefix), suffix)
        ).otherwise(serialized)

    def canonicalize(document: JsonDocument) -> Column:
        return bind_once(
            _to_canonical_json(document.get("map<string, variant>")),
            unquote_long_integers,
        )

    return with_parsed_json(
        df, output_col, when(has_long_integer, quoted).otherwise(text), canonicalize
    )


def _to_canonical_json(fields: Column) -> Column:
    def serialize_entry(entry: Column) -> Column:
        value = coalesce(to_json(entry["value"]), lit("null"))
        text = concat(to_json(entry["key"].cast("variant")), lit(":"), value)
        return struct(entry["key"].alias("key"), text.alias("text"))

    sorted_entries = sort_array(transform(map_entries(fields), serialize_entry))["text"]
    return bind_once(
        concat(lit("{"), array_join(sorted_entries, ","), lit("}")),
        _lowercase_unicode_escapes,
    )


def _lowercase_unicode_escapes(text: Column) -> Column:
    normalized = text
    for digit in "ABCDEF":
        normalized = regexp_replace(
            normalized, rf"(?<!\\)((?:\\\\)*+\\u00[01]){digit}", f"$1{digit.lower()}"
        )
    return when(text.contains(r"\u00"), normalized).otherwise(text)
