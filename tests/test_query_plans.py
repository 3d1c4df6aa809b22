"""Tests for the physical plan properties that determine whether a job scales to 100x the data."""

import re
from itertools import takewhile

import pytest

from spendloom.plans import adhoc, clients, destinations, sync, warehouse_reads, web
from spendloom.primitives.copies import CROWDED_ROWS, deduplicate
from spendloom.primitives.joins import join_summary
from spendloom.primitives.scans import parallelize_scan
from spendloom.sources import pulls
from spendloom.sources.tables import read_table
from spendloom.streaming.web_sessions import stream_web_sessions
from tests.compare import get_physical_plan
from tests.rows import (
    MONTH,
    march_timestamp,
    make_event,
    march_date,
    make_request,
    stored,
    values,
)


@pytest.fixture
def data_dir(samples):
    return str(samples / "sf0.001")


def get_table_scan(df, table):
    """Return the attributes of the table's scan node. The plan must scan the table exactly once."""
    (scan,) = (
        node
        for node in get_physical_plan(df).split("\n\n")
        if re.search(rf"Location: .*/{table}\b", node)
    )
    return dict(line.split(": ", 1) for line in scan.splitlines() if ": " in line)


@pytest.fixture
def executed_plans(spark):
    """Return a callable that lists the physical plans executed since the test began, including eager job steps."""

    def get_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = spark._jsparkSession.sharedState().statusStore().executionsList()
        return (executions.apply(i) for i in reversed(range(executions.size())))

    baseline_id = next((run.executionId() for run in get_executions()), -1)
    return lambda: [
        run.physicalPlanDescription()
        for run in takewhile(
            lambda run: run.executionId() > baseline_id, get_executions()
        )
    ]


def find_plan_nodes(plans, pattern):
    nodes = [
        node
        for plan in plans
        for node in plan.split("\n\n")
        if re.search(pattern, node)
    ]
    assert nodes
    return nodes


def find_shuffles(*plans):
    return find_plan_nodes(plans, r"\A\(\d+\) Exchange")


def test_daily_sync_pushes_down_page_filters_and_does_not_shuffle_bodies(
    spark, data_dir, executed_plans
):
    destinations.sync_all_clients(spark, data_dir)
    plans = executed_plans()
    for scan in find_plan_nodes(plans, "Location: .*/report_pages"):
        assert re.search(
            r"PushedFilters: .*(EqualTo\(range_start,2024-03-09|GreaterThanOrEqual\(pull_id)",
            scan,
        )
        assert "body" not in scan or "EqualTo(range_start,2024-03-09)" in scan
    assert not any(
        "body#" in exchange
        for exchange in find_plan_nodes(plans, r"\A\(\d+\) Exchange")
    )


def test_each_body_is_parsed_once(spark, data_dir, monkeypatch):
    monkeypatch.setattr(pulls, "stage", lambda df: df)
    pull_filter = pulls.PullFilter(["meta", "linkedin"], ["campaign"], [MONTH])
    parsed_pages = pulls.assemble_pulls(
        read_table(spark, data_dir, "report_pages"), pull_filter
    ).pages
    # The second from_json call is a fallback, evaluated only for documents nested too deeply for the first.
    assert get_physical_plan(parsed_pages).count("from_json") == 2


def test_parallelized_scan_returns_each_row_once(spark, samples):
    pages = read_table(spark, str(samples / "sf0.1"), "report_pages")
    parallelized = parallelize_scan(pages, "pull_id")
    assert "Union" in get_physical_plan(parallelized) and values(
        parallelized, *pulls.PAGE_KEY
    ) == values(pages, *pulls.PAGE_KEY)


def test_single_day_read_pushes_down_date_filter_and_window_limit(
    landing, executed_plans
):
    landing.add("metrics_daily", *(stored(march_date(day), day) for day in range(1, 9)))
    landing.add(
        "service_requests",
        make_request(
            "warehouse.metrics", {"from_date": "2024-03-05", "to_date": "2024-03-05"}
        ),
    )
    assert values(landing.run(warehouse_reads.warehouse_metrics_reads), "spend") == [5]
    plans = executed_plans()
    for scan in find_plan_nodes(plans, "Location: .*/metrics_daily"):
        assert (
            "GreaterThanOrEqual(metric_date,2024-03-05), LessThanOrEqual(metric_date,2024-03-05)"
            in scan
        )
    assert find_plan_nodes(plans, r"row_number\(\), 20000, Partial")


def test_site_counts_push_down_shard_filter_and_prune_columns(spark, data_dir):
    scan = get_table_scan(sync.unified_daily_series(spark, data_dir), "web_events")
    assert "GreaterThanOrEqual(table_suffix,20240215)" in scan["PushedFilters"]
    assert scan["ReadSchema"].count(":") == 5


def test_query_parameters_are_pushed_down_to_scan(spark, data_dir):
    scan = get_table_scan(adhoc.adhoc_sql_daily_sessions(spark, data_dir), "web_events")
    assert "LessThanOrEqual(table_suffix,20240315)" in scan["PushedFilters"]


def test_warehouse_reads_prune_partitions(spark, data_dir, warehouse):
    sync.ga4_warehouse_sync(spark, data_dir, warehouse_dir=warehouse.root.path)
    page = warehouse_reads.warehouse_metrics_page(
        spark, data_dir, source="Meta", warehouse_dir=warehouse.root.path
    )
    assert re.search(
        r"metric_week#\d+ >= 2024-02-12.*source#\d+ = meta",
        get_table_scan(page, "metrics_daily")["PartitionFilters"],
    )
    assert "TakeOrderedAndProject" in get_physical_plan(page)
    audit = web.load_event_shards(spark, data_dir, warehouse_dir=warehouse.root.path)
    assert ">= 20240215" in get_table_scan(audit, "events")["PartitionFilters"]


def test_site_jobs_prune_stored_event_shards(
    spark, data_dir, warehouse, executed_plans
):
    options = {"warehouse_dir": warehouse.root.path}
    web.load_event_shards(spark, data_dir, **options)
    results = (
        web.web_sessions(spark, data_dir, since=march_date(10), **options),
        adhoc.adhoc_sql(
            spark,
            data_dir,
            sql="SELECT * FROM events WHERE table_suffix >= '20240309'",
            **options,
        ),
    )
    assert all(
        ">= 20240309" in get_table_scan(df, "events")["PartitionFilters"]
        for df in results
    )
    sync.ga4_warehouse_sync(
        spark, data_dir, preset="LAST_7_DAYS", stored_events=True, **options
    )
    web.stored_page_report(spark, data_dir, first_shard=march_date(9), **options)
    assert all(
        ">= 20240309" in scan
        for scan in find_plan_nodes(executed_plans(), r"Location: .*/events\b")
    )


def test_event_deduplication_and_slot_aggregation_share_one_shuffle_and_sort(
    spark, data_dir
):
    plan = get_physical_plan(web.web_sessions(spark, data_dir))
    assert ["event_timestamp#" in shuffle for shuffle in find_shuffles(plan)] == [
        True,
        False,
    ]
    assert (
        len(find_plan_nodes([plan], r"\A\(\d+\) Sort\n.*event_timestamp#")) == 1
        and "HashAggregate" not in plan
    )


def test_stream_shuffles_by_slot_unless_logged_events_outnumber_new_events(
    landing, warehouse, executed_plans
):
    def run_batch_and_get_shuffle_keys(*minutes):
        """Stream a batch and return the partition keys of all digest shuffles so far, excluding the log write."""
        landing.add(
            "web_events",
            *(make_event("click", march_timestamp(9, 0, minute)) for minute in minutes),
        )
        landing.run(stream_web_sessions, warehouse_dir=warehouse.root.path)
        shuffles = (
            node
            for node in find_shuffles(*executed_plans())
            if "digest#" in node and "REBALANCE" not in node
        )
        return {
            re.search(r"hashpartitioning\(.*(slot|digest)#", node)[1]
            for node in shuffles
        }

    assert run_batch_and_get_shuffle_keys(1, 2) == {"slot"}
    assert run_batch_and_get_shuffle_keys(2, 3) == {"slot"}
    assert run_batch_and_get_shuffle_keys(4) == {"slot", "digest"}


def test_cohorts_shuffle_only_slot_bounds_and_channel_by_visitor(spark, data_dir):
    plan = get_physical_plan(web.visitor_retention_cohorts(spark, data_dir))
    (visitor_shuffle,) = find_plan_nodes(
        find_shuffles(plan), r"hashpartitioning\(.*user_pseudo_id#\d+, \d+\)"
    )
    columns = set(re.findall(r"(\w+)#", visitor_shuffle))
    assert columns == {
        "project",
        "dataset",
        "user_pseudo_id",
        "started_at",
        "ended_at",
        "channel",
    }


def test_deduplicate_colocates_small_groups_and_splits_skewed_group(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(CROWDED_ROWS).selectExpr(
        "if(id < 30, id % 3, -1) AS key", "id", "string(id) AS text"
    )
    deduplicated = deduplicate(df.union(df), ["key"], ["id"])
    assert values(deduplicated, "id") == list(range(CROWDED_ROWS))
    keys = values(
        deduplicated.selectExpr("key", "spark_partition_id()").distinct(), "key"
    )
    assert keys == [-1] * int(session.conf.get("spark.sql.shuffle.partitions")) + [
        0,
        1,
        2,
    ]


def test_top_n_limit_is_applied_before_shuffle(spark, data_dir):
    assert (
        get_physical_plan(clients.top_campaigns_per_client(spark, data_dir)).count(
            "row_number(), 5, Partial"
        )
        == 2
    )


def test_join_summary_uses_skew_join_for_hot_key(spark):
    # Disable broadcast joins and lower the AQE thresholds so that a few thousand rows trigger a skew join.
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    for setting in (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ):
        session.conf.set(f"spark.sql.adaptive.{setting}", "1k")
    df = session.range(20_000, numPartitions=8).selectExpr(
        "if(id % 4 = 0, id, -1) AS key", "md5(string(id))"
    )
    joined = join_summary(df, df.groupBy("key").count(), ["key"])
    assert len(joined.collect()) == 20_000
    assert "skew=true" in get_physical_plan(joined)
