"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import inspect
import io
import math
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdtone.definitions import build_sql
from crowdtone.sources import table as stored_tables
from crowdtone.sources.schemas import INPUT_SCHEMAS

START_TIME = datetime(2024, 3, 9, tzinfo=timezone.utc)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(9,6)": pa.decimal128(9, 6),
}

# Small synthetic word lists for tests.
WORD_LISTS = {
    "emotion_lines": [
        "glad\tjoy\t1",
        "glad\tpositive\t1",
        "glad\tanger\t0",
        "grim\tfear\t1",
        "grim\tsadness\t1",
        "grim\tnegative\t1",
        "shock\tsurprise\t1",
        "shock\tdisgust\t1",
        "b1g\tjoy\t0",
        "table\tjoy\t0",
    ],
    "hashtag_lines": [
        "joy\tglad\t0.5",
        "anger\tref\t0.75",
        "joy\tref\t0.25",
        "sadness\t#gutted\t1.5",
        "fear\tcalm\t-0.25",
        "trust\tkeeper\t0.5",
    ],
    "phrase_lines": [
        "#cheer\t0.75\t#\t10",
        "cheer\t0.5\tV\t20",
        "glad\t0.5\tA\t30",
        "grim day\t-1\tA+N\t3",
        "calm\t0.25\tA\t7",
        "so\t-1\tR\t9",
        "grim\t-0.5\tA\t5",
    ],
    "affect_lines": [
        "word,c1,c2,weight",
        "glad,0,0,0.5",
        "calm,0,0,-1",
        "calm,0,0,0.25",
        "grim,0,0,-0.5",
        "overweight,0,0,-0.75",
    ],
    "stopword_lines": ["the,so,is"],
}


def timestamp_at(seconds: float) -> datetime:
    return START_TIME + timedelta(seconds=seconds)


def make_post(
    post_id: int,
    text: str | None,
    ts: float = 0,
    received: float | None = None,
    **fields,
) -> dict:
    """Build a post record, with event and arrival times given in seconds from ``START_TIME``."""
    received_at = timestamp_at(ts if received is None else received)
    return {
        "post_id": post_id,
        "text": text,
        "ts": timestamp_at(ts),
        "received_at": received_at,
        "user_id": 1,
        "lang": "en",
    } | fields


def create_arrow_table(table_name: str, rows: Iterable[dict | str]) -> pa.Table:
    """Build an Arrow table with the named input schema. Word list and feed rows can be given as raw lines."""
    fields = [field.split() for field in INPUT_SCHEMAS[table_name].split(", ")]
    records = [
        (
            {
                "line_no": line_no,
                "line_id": line_no,
                "received_at": timestamp_at(line_no),
                "raw_line": row,
            }
            if isinstance(row, str)
            else row
        )
        for line_no, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(
        records, pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields])
    )


def create_input_df(
    spark: SparkSession, table_name: str, rows: Iterable[dict | str]
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(table_name, rows))


def append_input_file(
    folder: Path, table_name: str, rows: Iterable[dict | str]
) -> None:
    """Append a Parquet part file to the input table ``table_name``."""
    table_path = Path(folder) / f"{table_name}.parquet"
    table_path.mkdir(parents=True, exist_ok=True)
    part_path = table_path / f"part-{len(list(table_path.iterdir())):04d}.parquet"
    # Write, then rename, so a running stream never reads a partial file.
    pq.write_table(create_arrow_table(table_name, rows), table_path / "_unfinished")
    (table_path / "_unfinished").rename(part_path)


def write_inputs(folder: Path, **tables: Iterable[dict | str] | None) -> str:
    """Write all input tables, defaulting to their ``WORD_LISTS`` entry or no rows. Pass ``None`` to skip a table."""
    for table_name in INPUT_SCHEMAS:
        rows = tables.get(table_name, WORD_LISTS.get(table_name, []))
        if rows is not None:
            append_input_file(folder, table_name, rows)
    return str(folder)


def run_duckdb_query(folder: Path | str, sql: str) -> pa.Table:
    """Run SQL in DuckDB, with the input tables in ``folder`` as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_name in INPUT_SCHEMAS:
            path = Path(folder) / f"{table_name}.parquet"
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return pa.table(connection.sql(sql))


def run_sql_definition(folder: Path | str, name: str) -> pa.Table:
    """Run the named SQL definition in DuckDB and return its result."""
    return run_duckdb_query(folder, build_sql(name))


def collect_records(result: DataFrame | pa.Table) -> list[dict]:
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples, converting decimals to floats and sorting with nulls first."""
    row_tuples = [
        tuple(_decimal_to_float(record[name]) for name in columns or record)
        for record in collect_records(result)
    ]
    return sorted(row_tuples, key=_sort_key)


def assert_tables_equal(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and allowing for floating-point error."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(rows(actual), rows(expected)):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def get_executed_plan(df: DataFrame) -> str:
    """Return the physical plan, including adaptive query execution (AQE) changes if ``df`` has been collected."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


@contextmanager
def run_concurrently(
    request: pytest.FixtureRequest, work: Callable
) -> Iterator[dict[tuple, Future]]:
    """Submit ``work`` for each selected test using the requesting fixture, and yield futures keyed by argument tuple.

    The parameter names of ``work`` must match the tests' parameters. Small Spark jobs are mostly bound by
    single-threaded query planning, so running them concurrently speeds up the suite considerably.
    """
    param_names = list(inspect.signature(work).parameters)
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    cases = dict.fromkeys(
        tuple(test.callspec.params[name] for name in param_names) for test in tests
    )
    pool = ThreadPoolExecutor(6)
    try:
        yield {case: pool.submit(work, *case) for case in cases}
    finally:
        pool.shutdown(cancel_futures=True)


@contextmanager
def override_spark_conf(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def track_rows_read(spark: SparkSession, path: Path) -> Iterator[Accumulator]:
    """Count the rows that tasks read from the stored table at ``path``, before any filter."""
    rows_read = spark.sparkContext.accumulator(0)
    original_scan = stored_tables._scan
    count_row_udf = F.udf(
        lambda: rows_read.add(1) or True, "boolean"
    ).asNondeterministic()

    def scan_and_count(session, folder, *args):
        scanned_df = original_scan(session, folder, *args)
        return (
            scanned_df.filter(count_row_udf())
            if folder.path == str(path)
            else scanned_df
        )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(stored_tables, "_scan", scan_and_count)
        yield rows_read


def simulate_executor_loss(spark):
    """Simulate losing every executor by discarding all shuffle outputs and cached blocks."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark._jsc.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _decimal_to_float(value):
    return float(value) if isinstance(value, Decimal) else value


def _sort_key(row: tuple) -> list:
    def normalize(value):
        if isinstance(value, float):
            return math.inf if math.isnan(value) else round(value, 7)
        return value

    return [(value is not None, normalize(value)) for value in row]


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
