"""Stored tables expose their current rows to plain Parquet readers, even when writers fail."""

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from crowdtone.operators.shaping import create_local_df
from crowdtone.sources import table as tables
from crowdtone.sources.change_log import ChangeLog
from crowdtone.sources.files import Folder
from crowdtone.sources.table import FILE_COLUMN, Table, IncompleteWriteError, read_table
from tests.support import get_executed_plan, rows


@pytest.fixture
def pairs(spark):
    return lambda *values: create_local_df(spark, values, "id bigint, value string")


@pytest.fixture
def path(tmp_path):
    return f"{tmp_path}/a table"


@pytest.fixture
def table(spark, path):
    """Return a table partitioned by day, with ten ids per day."""
    return Table(spark, path, key=["id"], clock=F.timestamp_seconds(F.col("id") * 8640))


def test_replace_append_and_upsert(spark, path, table, pairs):
    table.replace(pairs((9, "gone")))
    table.replace(pairs((1, "a"), (2, "b"), (2, "b"), (5, "e")))
    table.append(pairs((3, "c"), (30, "f")))
    table.upsert(
        pairs((2, "B"), (4, "d")), removed=pairs((1, None), (4, None), (7, None))
    )
    assert rows(table.read()) == [(2, "B"), (3, "c"), (4, "d"), (5, "e"), (30, "f")]
    assert rows(table.last_written()) == [(2, "B"), (4, "d")]
    assert (
        rows(spark.read.parquet(path), "id", "value")
        == rows(read_table(spark, path))
        == rows(table.read())
    )


def test_append_is_idempotent_per_epoch(table, pairs):
    for epoch, value in [(0, "a"), (0, "repeat"), (1, "b"), (0, "stale")]:
        table.append(pairs((epoch, value)), epoch)
    assert rows(table.read()) == [(0, "a"), (1, "b")]


def test_other_day_partitions_are_neither_read_nor_rewritten(table, pairs):
    for values in [[(1, "a")], [], [(15, "b")], [(2, "late"), (16, "c")]]:
        table.append(pairs(*values))
    second_day_df = table.read(days={1})
    table.upsert(pairs((1, "A")))
    assert (
        rows(second_day_df) == [(15, "b"), (16, "c")]
        and len(second_day_df.inputFiles()) == 2
    )
    assert table.read(days={7}).isEmpty()


def test_upsert_accepts_explicit_file_list(table, pairs):
    table.replace(pairs((1, "a"), (1, "a"), (2, None), (15, "b")))
    files = [
        file for (file,) in rows(table.read_with_files().filter("id = 1"), FILE_COLUMN)
    ]
    table.upsert(pairs((1, "A")), files=files)
    assert (
        rows(table.read()) == [(1, "A"), (2, None), (15, "b")]
        and len(table.note().retired) == 1
    )


def test_upsert_rebalances_retained_rows_only_to_compact_small_files(
    spark, path, pairs, monkeypatch
):
    table = Table(spark, path, key=["id"])
    original_save = Table._save
    plans = []

    def save_and_record_plan(self, df, staging_dir):
        plans.append(get_executed_plan(df))
        original_save(self, df, staging_dir)

    monkeypatch.setattr(Table, "_save", save_and_record_plan)
    table.replace(pairs((1, "a"), (2, "b"), (None, "no key")))
    table.upsert(pairs((1, "A")))
    assert "REBALANCE" not in plans[-1]
    monkeypatch.setattr(tables, "_FOLD_AT_FILES", 2)
    table.upsert(pairs((2, "B")))
    assert "REBALANCE" in plans[-1]
    assert rows(table.read()) == [(None, "no key"), (1, "A"), (2, "B")]


def test_change_log_compaction_bounds_file_and_row_counts(
    spark, path, tmp_path, pairs, monkeypatch
):
    monkeypatch.setattr(tables, "_FOLD_AT_FILES", 3)
    log = ChangeLog(spark, path, key=["id"])
    for epoch in range(14):
        change_df = pairs((epoch % 2, str(epoch)))
        log.record(change_df, epoch, withdrawn=change_df)
        assert len(read_table(spark, path).inputFiles()) <= 4
    assert rows(log.read()) == [(0, "12"), (1, "13")] and log.has_epoch(13)
    assert read_table(spark, path).count() <= 10 and not list(
        (tmp_path / "_a table").iterdir()
    )


def test_tombstone_deletes_only_earlier_rows_with_matching_key(spark, path, pairs):
    log = ChangeLog(spark, path, key=["id"])
    log.record(
        pairs((1, "a"), (1, "a"), (None, "b")), 3, withdrawn=pairs((1, None), (2, None))
    )
    assert rows(log.read()) == [(None, "b"), (1, "a"), (1, "a")]
    log.record(pairs((2, "c")), 4, withdrawn=pairs((1, None), (None, None)))
    assert rows(log.read()) == [(None, "b"), (2, "c")]


def test_failed_write_preserves_table_and_leaves_no_staging_files(
    spark, path, tmp_path, table, pairs
):
    table.replace(pairs((1, "a")))
    with pytest.raises(SparkRuntimeException):
        table.replace(
            pairs((2, "b")).selectExpr("id", "string(raise_error('bad row')) AS value")
        )
    assert rows(spark.read.parquet(path), "id", "value") == [(1, "a")]
    assert not list((tmp_path / "_a table").iterdir())


@pytest.mark.parametrize(
    "write, n_moves",
    [("replace", 1), ("replace", 2), *[("upsert", n) for n in range(1, 7)]],
)
def test_next_writer_completes_interrupted_write(
    spark, path, table, pairs, monkeypatch, write, n_moves
):
    table.replace(pairs((1, "a")))
    original_move = Folder.move
    remaining_moves = list(range(n_moves))

    def move_or_fail(*args):
        remaining_moves.pop()
        original_move(*args)

    with monkeypatch.context() as patch:
        patch.setattr(Folder, "move", move_or_fail)
        patch.setattr(tables, "_READER_PATIENCE_SECONDS", 0.1)
        with pytest.raises(IndexError):
            getattr(table, write)(pairs((1, "A"), (20, "b")))
        with pytest.raises(IncompleteWriteError):
            read_table(spark, path)
    assert rows(Table(spark, path).read()) == [(1, "A"), (20, "b")]


def test_writer_deletes_only_its_own_obsolete_files(
    spark, path, tmp_path, table, pairs
):
    Table(spark, path).replace(pairs((0, "earlier run")))
    for version in range(3):
        table.replace(pairs((version, "this run")))
    (retained_dir,) = (tmp_path / "_a table").iterdir()
    assert rows(spark.read.parquet(str(retained_dir))) == [(0, "earlier run")]


def test_replace_refuses_to_overwrite_non_table_directory(path, table, pairs):
    pairs((1, "theirs")).write.parquet(path)
    with pytest.raises(FileExistsError):
        table.replace(pairs((2, "ours")))


def test_reading_missing_table_raises(table):
    with pytest.raises(FileNotFoundError):
        table.read()
