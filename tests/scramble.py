"""Generate deliberately corrupted copies of the sample tables for testing.

Values are nulled, malformed, padded or copied between rows, and one hot key per table gets about a third of its rows.
Only ingestion guarantees are preserved: required columns are non-null, IDs are unique, and any duplicates are exact.
"""

import json
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

# Table name -> (primary key columns, whether exact duplicates occur, key columns to skew).
_TABLES = {
    "report_pages": (("pull_id", "page_no"), True, ("account_id",)),
    "linkedin_responses": (("response_id",), False, ("account_id",)),
    "google_media": (("row_id",), True, ("account_id",)),
    "meta_ads": (("row_id",), True, ("account_id",)),
    "meta_videos": (("id",), False, ("title",)),
    "ad_accounts": (("row_id",), False, ("name",)),
    "sync_registry": (("entry_no",), False, ("meta_account_id",)),
    "property_registry": (("entry_no",), False, ("bq_project_id", "bq_dataset_id")),
    "metrics_daily": (
        ("id", "source", "account_id", "metric_date"),
        False,
        ("clicks",),
    ),
    "metric_batches": (("row_id",), True, ("account_id",)),
    "client_budgets": (("entry_no",), False, ("client_key",)),
    "service_requests": (("request_id",), False, ("route", "request_json")),
    "web_events": ((), True, ("project", "dataset", "user_pseudo_id")),
}
_REQUIRED_COLUMNS = {
    "report_pages": "account_id conversions_supported fetched_at landed_at page_count platform range_end range_start "
    "resource status",
    "linkedin_responses": "account_id fetched_at kind status",
    "google_media": "account_id resource",
    "meta_ads": "account_id",
    "ad_accounts": "listing platform",
    "sync_registry": "client_key",
    "property_registry": "client_key",
    "metrics_daily": "clicks conversion_value conversions impressions spend synced_at",
    "client_budgets": "client_key",
    "metric_batches": "batch_id received_at",
    "service_requests": "requested_at route status",
    "web_events": "dataset event_timestamp project table_suffix",
}
_CORRUPTION_RATE = 0.02


def write_corrupted_tables(source_dir: Path, target_dir: Path, seed: int = 0) -> None:
    """Write a corrupted copy of every input table."""
    rng = random.Random(seed)
    for name, (key_columns, has_duplicates, skew_columns) in _TABLES.items():
        table = pq.read_table(source_dir / f"{name}.parquet")
        rows = table.to_pylist()
        if key_columns:
            rows = list(
                {
                    tuple(row[column] for column in key_columns): row for row in rows
                }.values()
            )
        required_columns, hot_key_row = _REQUIRED_COLUMNS.get(
            name, ""
        ).split(), rng.choice(rows)
        corrupted_rows = [dict(row) for row in rows]
        for row in corrupted_rows:
            for column in (column for column in row if column not in key_columns):
                value = (
                    rng.choice(rows)[column]
                    if rng.random() < _CORRUPTION_RATE
                    else row[column]
                )
                value = (
                    _corrupt_json(value, rng)
                    if column in ("body", "request_json")
                    else _corrupt_value(value, rng)
                )
                row[column] = (
                    row[column]
                    if value is None and column in required_columns
                    else value
                )
            if rng.random() < 1 / 3:
                row.update({column: hot_key_row[column] for column in skew_columns})
        corrupted_rows += (
            rng.choices(corrupted_rows, k=len(corrupted_rows) // 10)
            if has_duplicates
            else []
        )
        rng.shuffle(corrupted_rows)
        pq.write_table(
            pa.Table.from_pylist(corrupted_rows, table.schema),
            target_dir / f"{name}.parquet",
        )


def _corrupt_value(value: object, rng: random.Random) -> object:
    if rng.random() < _CORRUPTION_RATE:
        if isinstance(value, str):
            return rng.choice(
                [None, "", " ", f"\u00a0{value}\u2003\n", value.upper(), f"'{value}'"]
            )
        return rng.choice([None, -value]) if isinstance(value, float) else None
    if isinstance(value, dict):
        return {key: _corrupt_value(child, rng) for key, child in value.items()}
    if isinstance(value, list):
        return [_corrupt_value(item, rng) for item in value]
    return value


def _corrupt_json(text: str | None, rng: random.Random) -> str | None:
    def corrupt_node(node: object) -> object:
        if rng.random() < _CORRUPTION_RATE / 4:
            return rng.choice(
                [None, "", "7", 7, 'x\u001f\\u001F"/', [], ["8"], {}, True]
            )
        if isinstance(node, dict):
            return {
                key: corrupt_node(child)
                for key, child in node.items()
                if rng.random() > _CORRUPTION_RATE / 4
            }
        return [corrupt_node(item) for item in node] if isinstance(node, list) else node

    try:
        document = json.loads(text or "")
    except ValueError:
        return text
    suffix = (
        rng.choice(["}", "]", ",1", " x", "\n"])
        if rng.random() < _CORRUPTION_RATE
        else ""
    )
    return json.dumps(corrupt_node(document), indent=rng.choice([None, 1])) + suffix
