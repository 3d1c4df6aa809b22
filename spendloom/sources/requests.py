"""Parse the reporting service's request log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, try_element_at

from spendloom.functions.documents import with_typed_json


def with_arguments(requests: DataFrame) -> DataFrame:
    """Add `arguments`, the request's JSON object parsed as a map of variants, or null if it cannot be parsed."""
    return with_typed_json(
        requests, "arguments", "request_json", "map<string, variant>"
    )


def parse_valid_requests(requests: DataFrame, *routes: str) -> DataFrame:
    """Return the requests whose payload is a JSON object, with parsed `arguments`, optionally filtered to `routes`."""
    filtered_df = requests.where(col("route").isin(*routes)) if routes else requests
    return with_arguments(filtered_df).where(col("arguments").isNotNull())


def get_argument(name: str, data_type: str = "string") -> Column:
    """Return a parsed request's argument cast to `data_type`, or null if it is missing, null or cannot be cast."""
    return try_element_at("arguments", lit(name)).try_cast(data_type)
