"""Test that every job handles empty input tables, as on a new installation."""

from concurrent.futures import ThreadPoolExecutor

from spendloom.jobs import get_all_jobs

# Some jobs emit default-site rows or totals even when the input is empty.
EMPTY_INPUT_ROW_COUNTS = {
    "account_date_coverage": 1,
    "compact_warehouse": 5,
    "event_property_targets": 1,
    "ga4_warehouse_sync": 30,
    "google_summary_all": 1,
    "unified_daily_series": 30,
    "unified_warehouse_sync": 1,
    "warehouse_drift": 1,
    "warehouse_source_status": 1,
}


def test_every_job_runs_on_empty_tables(landing):
    jobs = get_all_jobs()

    def get_row_count_or_error(job):
        try:
            return len(landing.run(job).collect())
        except ValueError as exc:
            return str(exc)

    with ThreadPoolExecutor(max_workers=6) as pool:
        results = dict(
            zip(jobs, pool.map(get_row_count_or_error, jobs.values()), strict=True)
        )
    assert results == dict.fromkeys(jobs, 0) | EMPTY_INPUT_ROW_COUNTS | {
        "sync_all_clients": "The client registry is empty"
    }
