"""Helpers for comparing results, inspecting query plans and injecting job failures."""

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

from smogmill.sources import inputs
from smogmill.sources.tables import Table
from smogmill.sources.warehouse import Warehouse


def collect_tuples(df: DataFrame, *columns) -> list[tuple]:
    """Collect rows as tuples, in order. Uses Arrow so that naive timestamps are not shifted."""
    table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_multiset(df: DataFrame, *columns) -> Counter:
    """Collect rows as a multiset, ignoring order but counting duplicates."""
    return Counter(collect_tuples(df, *columns))


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB SQL statement against the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table in inputs.ALL:
            path = Path(data_dir, f"{table.name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(table.name)
        return connection.sql(statement).to_arrow_table()


def assert_matches(df: DataFrame, expected: pa.Table) -> None:
    """Assert that the expected columns match, ignoring row order, with a 1e-9 float tolerance."""
    columns = sorted(
        expected.column_names, key=lambda c: pa.types.is_floating(expected[c].type)
    )

    def to_sorted_rows(table: pa.Table) -> list[dict]:
        return (
            table.select(columns)
            .sort_by([(name, "ascending") for name in columns])
            .to_pylist()
        )

    def values_match(a, b) -> bool:
        are_floats = isinstance(a, float) and isinstance(b, float)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) if are_floats else a == b

    actual_rows = to_sorted_rows(df.toArrow())
    expected_rows = to_sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if not all(
            values_match(actual_row[name], expected_row[name]) for name in columns
        ):
            assert actual_row == expected_row, f"{actual_row} is not {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by `explain`."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recording_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every checkpoint and Parquet write in the block."""
    plans = []

    def wrap_action(action, get_df):
        def record_and_run(target, *args, **kwargs):
            plans.append(get_physical_plan(get_df(target)))
            return action(target, *args, **kwargs)

        return record_and_run

    checkpoint = wrap_action(ClassicDataFrame.checkpoint, lambda df: df)
    parquet = wrap_action(DataFrameWriter.parquet, lambda writer: writer._df)
    with (
        mock.patch.object(ClassicDataFrame, "checkpoint", checkpoint),
        mock.patch.object(DataFrameWriter, "parquet", parquet),
    ):
        yield plans


def get_table_folder(warehouse: Warehouse, table: Table) -> Path:
    return Path(warehouse.root.removeprefix("file:"), table.path)


def list_partition_files(warehouse: Warehouse, table: Table, day: str) -> set[Path]:
    """List a date partition's files. Spark never reuses a name, so equal sets mean no rewrite."""
    return set(
        (get_table_folder(warehouse, table) / f"measurement_date={day}").rglob(
            "*.parquet"
        )
    )


@contextmanager
def stopping_after(table: Table) -> Iterator[None]:
    """Simulate a crash right after the job in the block writes the given table."""

    def inject_failure(write):
        def write_and_fail(warehouse, target_table, *args):
            write(warehouse, target_table, *args)
            if target_table is table:
                raise RuntimeError("stopped by the test")

        return write_and_fail

    patches = {
        name: inject_failure(getattr(Warehouse, name))
        for name in ("replace", "append", "update")
    }
    with mock.patch.multiple(Warehouse, **patches):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


@contextmanager
def stopping_in_swap(lost: Iterable[Path] = ()) -> Iterator[None]:
    """Simulate an update crashing after staging, with only the old files in `lost` deleted."""

    def delete_files_and_fail(*_):
        for path in lost:
            path.unlink()
        raise RuntimeError("stopped by the test")

    with mock.patch.object(Warehouse, "_overwrite", delete_files_and_fail):
        with pytest.raises(RuntimeError, match="stopped by the test"):
            yield
