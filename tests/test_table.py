"""Tests for keyed table writes: affected rows and partitions, and recovery from interrupted writes."""

import shutil
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest

from spendloom.primitives import scratch
from spendloom.storage.table import Table, TableSpec
from tests.rows import values

SPEC = TableSpec(
    "figures",
    "account string, day string, spend int",
    ("account", "day"),
    ("day",),
    ("account",),
)
INITIAL_ROWS = [("a", "01", 1), ("a", "02", 3), ("b", "01", 2)]


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(list(rows), SPEC.columns)


@pytest.fixture
def table(warehouse, frame):
    table = warehouse.table(SPEC)
    table.seed(frame(*INITIAL_ROWS))
    return table


def list_data_files(table):
    return {
        path.relative_to(table.root.path)
        for path in Path(table.root.path).rglob("*.parquet")
    }


def test_missing_table_reads_as_empty(warehouse):
    df = warehouse.table(SPEC).read()
    assert (df.dtypes, df.count()) == (
        [("account", "string"), ("day", "string"), ("spend", "int")],
        0,
    )


def test_upsert_updates_and_inserts_idempotently(table, frame):
    for _ in range(2):
        table.upsert(frame(("a", "01", 9), ("c", "03", 4)))
        assert values(table.read()) == [
            ("a", "01", 9),
            ("a", "02", 3),
            ("b", "01", 2),
            ("c", "03", 4),
        ]


def test_only_affected_partitions_are_rewritten(table, frame):
    files_before = list_data_files(table)
    table.upsert(frame())
    assert list_data_files(table) == files_before
    table.upsert(frame(("a", "01", 9)))
    assert {path.parent.name for path in files_before ^ list_data_files(table)} == {
        "day=01"
    }


def test_only_affected_partitions_are_listed(table, frame, monkeypatch):
    def get_input_partitions(df):
        return {Path(path).parent.name for path in df.inputFiles()}

    updates_df = frame(("z", "02", 0), ("z", "77", 0))
    by_value_df = table.partitions_of(updates_df)
    assert (
        get_input_partitions(by_value_df),
        values(by_value_df, "account", "day", "spend"),
    ) == ({"day=02"}, [("a", "02", 3)])
    assert values(table.read(day=["77"])) == values(table.read(day=[])) == []
    monkeypatch.setattr("spendloom.storage.table.MAX_NAMED_VALUES", 1)
    by_range_df = table.partitions_of(updates_df)
    assert (
        get_input_partitions(by_range_df),
        values(by_range_df, "account", "day", "spend"),
    ) == ({"day=01", "day=02"}, [("a", "02", 3)])


def test_partition_values_are_not_treated_as_glob_patterns(table, frame):
    special_char_rows = [("a", day, 5) for day in ("01,02", "0*", "x}", "é ü")]
    table.upsert(frame(*special_char_rows))
    table.upsert(frame(("b", "x}", 6)))
    assert values(table.read()) == sorted(
        [*INITIAL_ROWS, *special_char_rows, ("b", "x}", 6)]
    )
    assert values(table.read(day=["01,02"])) == [("a", "01,02", 5)]


def test_upsert_with_newest_by_preserves_newer_stored_row(table, frame):
    table.upsert(frame(("a", "01", 5), ("b", "01", 0)), newest_by=["spend"])
    assert values(table.read()) == [("a", "01", 5), ("a", "02", 3), ("b", "01", 2)]


def test_reseeding_does_not_overwrite_updates(table, frame):
    table.upsert(frame(("a", "01", 9)))
    table.seed(frame(*INITIAL_ROWS))
    assert values(table.read(), "spend") == [2, 3, 9]


def test_seeding_non_empty_table_inserts_only_missing_rows(warehouse, frame):
    table = warehouse.table(SPEC)
    table.upsert(frame(("a", "01", 9)))
    table.seed(frame(*INITIAL_ROWS))
    assert values(table.read(), "spend") == [2, 3, 9]


def test_replace_can_empty_a_partition(table, frame):
    table.replace(
        frame(("c", "01", 7)), scope=frame(("a", "01", 0), ("a", "02", 0)).drop("spend")
    )
    assert values(table.read()) == [("b", "01", 2), ("c", "01", 7)]
    table.upsert(frame(("d", "02", 8)))
    assert values(table.read(), "account") == ["b", "c", "d"]


def test_partition_values_do_not_allow_path_traversal(table, frame):
    unsafe_path_rows = [("a", "../up", 1), ("a", "x=y/%41 :", 2)]
    table.upsert(frame(*unsafe_path_rows))
    assert values(table.read()) == sorted(INITIAL_ROWS + unsafe_path_rows)
    assert [path.name for path in Path(table.root.path).parent.iterdir()] == ["figures"]


def test_crash_between_partition_delete_and_move_loses_no_data(
    table, frame, monkeypatch
):
    def crash_mid_write(self, content):
        shutil.rmtree(Path(self.root.path, "day=01"))
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Table, "_write", crash_mid_write)
        table.upsert(frame(("a", "01", 9)))
    assert {
        path.parent.name
        for path in list_data_files(table)
        if "_journal" not in path.parts
    } == {"day=02"}
    assert values(table.read()) == [("a", "01", 9), ("a", "02", 3), ("b", "01", 2)]

    table.upsert(frame(("a", "01", 10)))
    table.upsert(frame(("a", "02", 11)))
    assert values(table.read()) == [("a", "01", 10), ("a", "02", 11), ("b", "01", 2)]


def test_side_outputs_of_earlier_runs_are_retained(warehouse, frame):
    first_output_df = warehouse.side_output("notes", frame(("a", "01", 1)))
    warehouse.side_output("notes", frame(("a", "01", 2)))
    assert values(first_output_df, "spend") + values(
        warehouse.latest_output("notes"), "spend"
    ) == [1, 2]
    with pytest.raises(FileNotFoundError):
        warehouse.latest_output("other")


def mock_cluster_session(conf):
    """Return a mock SparkSession with a YARN master and the given configuration."""
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_staging_requires_shared_checkpoint_dir():
    folder = scratch.allocate_scratch_folder(
        mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"}), "stage"
    )
    assert folder.path.startswith("hdfs:///shared/spendloom-")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.allocate_scratch_folder(mock_cluster_session({}), "stage")


def test_appending_versions_preserves_existing_files_until_compaction(warehouse, frame):
    table = warehouse.table(replace(SPEC, versioned_by=("spend",)))
    table.append_newer(frame(*INITIAL_ROWS))
    files_before = list_data_files(table)
    table.append_newer(frame(*INITIAL_ROWS))
    assert list_data_files(table) == files_before
    table.append_newer(frame(("a", "01", 9), ("b", "01", 0), ("c", "01", 4)))
    latest_rows = [("a", "01", 9), ("a", "02", 3), ("b", "01", 2), ("c", "01", 4)]
    assert (
        files_before < list_data_files(table)
        and values(table.read()) == latest_rows
        and table.versions().count() == 5
    )
    assert table.compact() == 1
    assert values(table.versions()) == latest_rows
    assert {path.parent.name for path in files_before & list_data_files(table)} == {
        "day=02"
    } and len(list_data_files(table)) == 2


def test_new_partition_is_loaded_without_journaling(table, frame, monkeypatch):
    files_before = list_data_files(table)
    with monkeypatch.context() as patch:
        patch.delattr(Table, "_rewrite")
        table.reload(frame(("a", "03", 5)), unit=["account"])
    assert {path.parent.name for path in files_before ^ list_data_files(table)} == {
        "day=03"
    }
    table.reload(frame(("a", "01", 7), ("b", "04", 8)), unit=["account"])
    assert values(table.read(), "spend") == [2, 3, 5, 7, 8]
