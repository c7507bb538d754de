"""Shared test helpers for comparing tables, querying with DuckDB and writing small wiki datasets."""

import tracemalloc
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pagekin.limits import Limit
from pagekin.scratch import get_checkpoint_folder
from pagekin.sources.wiki import SCHEMAS

# Limits low enough that small test tables exercise every code path meant for very large inputs.
TINY_LIMITS = {
    Limit.BROADCAST_ROWS.setting: 1,
    Limit.HOT_KEY_ROWS.setting: 10,
    Limit.MODEL_BROADCAST_BYTES.setting: 0,
    Limit.TEXT_BLOCK_BYTES.setting: 700,
    Limit.SEARCH_BLOCK_ROWS.setting: 24,
    Limit.FULL_LIST_ROWS.setting: 24,
    Limit.PAIR_BLOCK_ROWS.setting: 16,
    Limit.HASHED_GROUP_ROWS.setting: 40,
    Limit.MIN_BLOCK_ROWS.setting: 8,
    Limit.BUCKET_BYTES.setting: 2_000,
    Limit.GRAPH_TASK_EDGES.setting: 40,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 37,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark config values, restoring them on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_jobs_concurrently(
    request: pytest.FixtureRequest, data_dir: str
) -> dict[Callable, Future[pa.Table]]:
    """Run the ``job`` parameter of every selected test that uses the calling fixture.

    Returns a completed future per job. On small tables, query planning dominates the runtime,
    so running jobs concurrently is much faster.
    """
    spark = request.getfixturevalue("spark")
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            job: pool.submit(lambda job: job(spark, data_dir).toArrow(), job)
            for job in (test.callspec.params["job"] for test in tests)
        }


def get_reference_sql(job) -> str | None:
    """Return the job's ``<JOB_NAME>_SQL`` constant from its sibling ``_sql`` module, if any."""
    module_name = f"{job.__module__}_sql"
    return find_spec(module_name) and getattr(
        import_module(module_name), f"{job.__name__.upper()}_SQL", None
    )


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{file_pattern}'")
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types and rows, ignoring row order and float rounding error."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows

    non_float_columns = [
        field.name for field in actual.schema if not pa.types.is_floating(field.type)
    ]
    sort_keys = [(name, "ascending") for name in non_float_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if name in non_float_columns:
            assert actual[name].equals(expected[name]), _describe_first_difference(
                actual, expected, name
            )
        else:
            assert (
                actual[name].is_null().equals(expected[name].is_null())
            ), f"nulls in {name}"
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-9, atol=1e-12
            )


def _describe_first_difference(
    actual: pa.Table, expected: pa.Table, column: str
) -> str:
    row_pairs = zip(actual.to_pylist(), expected.to_pylist(), strict=True)
    actual_row, expected_row = next(
        (left, right) for left, right in row_pairs if left[column] != right[column]
    )
    return f"{column}: got {actual_row!r:.500}, expected {expected_row!r:.500}"


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a small DataFrame as a sorted list of tuples."""
    return sorted(
        (tuple(row) for row in df.select(*columns or "*").collect()), key=repr
    )


def count_shuffled_rows(df: DataFrame, column: str) -> int:
    """Execute a DataFrame and count the rows written by shuffles whose schema includes ``column``."""

    def count_in_subtree(node) -> int:
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return count_in_subtree(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return count_in_subtree(node.plan())
        shuffles_column = (
            node_type == "ShuffleExchangeExec" and column in node.schema().fieldNames()
        )
        rows_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if shuffles_column
            else 0
        )
        return rows_written + sum(
            count_in_subtree(node.children().apply(n))
            for n in range(node.children().size())
        )

    df.collect()
    return count_in_subtree(df._jdf.queryExecution().executedPlan())


def list_scratch_files(spark: SparkSession) -> set[Path]:
    """Return all files under the session's shared checkpoint directory."""
    checkpoint_dir = Path(get_checkpoint_folder(spark).removeprefix("file:"))
    return {
        parent / name for parent, _, names in checkpoint_dir.walk() for name in names
    }


def measure_peak_bytes(func: Callable[[], object]) -> int:
    """Return the peak memory, in bytes, allocated by Python and NumPy while calling ``func``."""
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def timestamp_at_minute(minutes: float) -> datetime:
    """Return the timestamp ``minutes`` minutes after 2024-03-06 00:00 UTC."""
    return datetime(2024, 3, 6, tzinfo=UTC) + timedelta(minutes=minutes)


def append_rows(data_dir: Path, **tables: Sequence[tuple] | pa.Table) -> str:
    """Append one Parquet file to each named input table in ``data_dir`` and return the directory."""
    for name, rows in tables.items():
        if not isinstance(rows, pa.Table):
            schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
            records = [dict(zip(schema.names, row, strict=True)) for row in rows]
            rows = pa.Table.from_pylist(records, schema)
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        # Write to a temporary name and rename so a running stream never reads a partial file.
        pq.write_table(rows, table_dir / "_incoming")
        (table_dir / "_incoming").rename(table_dir / f"{uuid.uuid4().hex}.parquet")
    return str(data_dir)
