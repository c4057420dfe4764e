"""Helpers for building small tables and comparing results."""

import contextlib
import io
import itertools
import math
from collections.abc import Iterable, Iterator, Sequence
from unittest import mock

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from keymood.schemas import TABLES
from keymood.session import create_small_df


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a small DataFrame that is processed by tasks; Spark would evaluate a local relation during planning."""
    column_names = StructType.fromDDL(schema).names
    return create_small_df(
        spark, [dict(zip(column_names, row, strict=True)) for row in rows], schema
    ).coalesce(2)


def make_processed_log(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Create a processed comment log from partial rows, filling in defaults; `seq` defaults to the row index."""
    defaults = {"created_utc": 0, "cleaned": "text", "sentiment": 1.0}
    filled_rows = [
        {"seq": n, "id": f"c{row.get('seq', n)}", **defaults, **row}
        for n, row in enumerate(rows)
    ]
    return create_small_df(spark, filled_rows, TABLES["processed_comments"])


def get_query_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def collect_plan_row_counts(df: DataFrame) -> list[tuple[str, int]]:
    """Execute `df` and return each executed plan node with its output row count. A reused shuffle counts once."""
    df.collect()
    row_counts = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        metric = node.metrics().get("numOutputRows")
        row_counts.append(
            (node.simpleString(100), metric.get().value() if metric.isDefined() else 0)
        )
        stack += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
    return row_counts


def run_sql(query: str, tables_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.sql(f"CREATE VIEW {name} AS FROM '{tables_dir}/{name}.parquet'")
        return connection.sql(query).to_arrow_table()


def to_row_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    columns = (result.toArrow() if isinstance(result, DataFrame) else result).columns
    return list(zip(*(column.to_pylist() for column in columns)))


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that the rows match in any order, comparing floats within the relative `tolerance`."""
    actual_rows = sorted(to_row_tuples(actual), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            _values_equal(a, b, tolerance) for a, b in zip(left, right)
        ), (left, right)
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(actual: pa.Table, query: str, tables_dir: str) -> None:
    expected = run_sql(query, tables_dir)
    assert _columns(actual) == _columns(expected)
    assert_rows_equal(actual, to_row_tuples(expected))


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).removeprefix("large_").partition("[")[0])
        for field in table.schema
    ]


def _values_equal(left: object, right: object, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=tolerance, abs_tol=1e-12)
    return left == right


def _sort_key(row: Sequence) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value:.6f}" for value in row if isinstance(value, float)
    ]


@contextlib.contextmanager
def failing_once(
    owner: type, method: str, call: int = 1, after: bool = False
) -> Iterator[None]:
    """Simulate a job interruption by failing one call to a method, before or after the original runs."""
    original = getattr(owner, method)
    call_counter = itertools.count(1)

    def inject_failure(*args: object, **kwargs: object) -> object:
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise OSError("stopped for the test")

    with mock.patch.object(owner, method, inject_failure):
        yield
