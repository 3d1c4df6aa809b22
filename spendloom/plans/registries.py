"""Jobs that normalize client settings and use them to route requests."""

from pyspark.sql import DataFrame, SparkSession

from spendloom.jobs import job
from spendloom.operators import registries
from spendloom.sources.requests import get_argument, parse_valid_requests
from spendloom.sources.tables import read_table


@job
def sync_client_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the source and destination of each client's ad data from the normalized sync registry.

    Returns one row per client and ad platform, with its project, dataset and normalized account ID (null if unset).
    Missing settings use their defaults. Entries are deduplicated by slug, keeping the last.
    """
    return registries.get_client_targets(read_table(spark, data_dir, "sync_registry"))


@job
def event_property_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each client's event dataset and the account ID used for its web property in the warehouse.

    Returns one row per client. Entries missing a project or dataset are ignored; if none remain, the default property
    is used.
    """
    return registries.get_property_targets(
        read_table(spark, data_dir, "property_registry")
    )


@job
def resolve_event_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the target web property of each logged `ga4.sync` request.

    Returns one row per valid request. `resolved_by` is 'registry' or 'unknown_client' if the request specifies a
    client, otherwise 'explicit' if it specifies a project and dataset, otherwise 'default'.
    """
    requests = parse_valid_requests(
        read_table(spark, data_dir, "service_requests"), "ga4.sync"
    )
    request_args = requests.select(
        "request_id",
        *(get_argument(name).alias(name) for name in registries.EVENT_TARGET_ARGUMENTS)
    )
    return registries.with_event_target(
        request_args, read_table(spark, data_dir, "property_registry")
    )
