"""Skew-resistant running aggregates that stay parallel regardless of group size.

A standard window sends each group to one task. Here the rows are range-partitioned by (group, order)
into buckets of similar size, so a large group spans many buckets. Each bucket gets one carry-over row
that aggregates the group's preceding buckets, and the window then runs with one task per bucket.
"""

import json
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F

from keymood.functions.sql_text import quote
from keymood.session import shuffle_partitions

# An aggregate function that can merge its own partial results, such as `F.sum` or `F.max`, and its input as SQL.
Aggregate = tuple[Callable[[str], Column], str]

_MAX_ROWS_PER_SLICE = 5_000_000
_MAX_SLICES = 20_000
_SAMPLES_PER_SLICE, _MAX_SAMPLES = 200, 400_000


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, Aggregate],
    include_current: bool = True,
) -> DataFrame:
    """Add one column per aggregate, computed cumulatively within each group in ascending `order_by` order.

    `order_by` must be unique within a group. Without `keys` the whole table is one group, and the result
    is sorted across its partitions. `df` is read several times, so pass a scan, or a result that has been
    materialized or cached.
    """
    sort_key = (
        f"struct(xxhash64({', '.join(keys) or 0}) AS _group, {', '.join(order_by)})"
    )
    column_exprs = {
        "_point": sort_key,
        "_is_row": "true",
        **{name: expr for name, (_, expr) in aggregates.items()},
    }
    prepared = df.withColumns(
        {name: F.expr(expr) for name, expr in column_exprs.items()}
    )
    boundaries = _sample_range_boundaries(prepared.select("_point.*"))
    bucketed = _with_range_bucket(prepared, boundaries)
    agg_columns = {name: agg_func(name) for name, (agg_func, _) in aggregates.items()}

    def aggregate_over(window: WindowSpec, frame_end: int) -> dict[str, Column]:
        frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
        return {name: aggregate.over(frame) for name, aggregate in agg_columns.items()}

    # Only groups split by a boundary have preceding buckets, so there are at most two carry-over rows per boundary.
    boundary_groups = (
        ", ".join(sorted({f"{boundary['_group']}L" for boundary in boundaries}))
        or "NULL"
    )
    carry_over = (
        bucketed.filter(f"_point._group IN ({boundary_groups})")
        .groupBy(*keys, "_slice")
        .agg(
            F.expr("false AS _is_row"),
            *(aggregate.alias(name) for name, aggregate in agg_columns.items()),
        )
        .withColumns(aggregate_over(Window.partitionBy(*keys).orderBy("_slice"), -1))
    )
    bucket_window = Window.partitionBy(*keys, "_slice").orderBy("_is_row", *order_by)
    return (
        bucketed.drop("_point")
        .unionByName(carry_over, allowMissingColumns=True)
        .repartitionById(len(boundaries) + 1, "_slice")
        .withColumns(
            aggregate_over(bucket_window, Window.currentRow if include_current else -1)
        )
        .filter("_is_row")
        .drop("_is_row", "_slice")
    )


def with_running_sums(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    value_exprs: Mapping[str, str],
    boundary_source: DataFrame,
) -> DataFrame:
    """Add running sums like `with_running_aggregates`, but read and shuffle an expensive `df` only once.

    Buckets are ranges of the first `order_by` column, shared by all groups. Their boundaries are sampled from
    `boundary_source`, any cheap table in which that column has a similar distribution. `key` must not be null.
    """
    sort_key = f"struct({order_by[0]}) AS _point"
    boundaries = _sample_range_boundaries(boundary_source.select(order_by[0]))
    bucketed = (
        _with_range_bucket(df.selectExpr("*", sort_key), boundaries)
        .drop("_point")
        .repartition(key, "_slice")
    )

    # Order buckets by their first row so that both join sides need the same columns and reuse the shuffle.
    sums = (F.sum(F.expr(expr)).alias(name) for name, expr in value_exprs.items())
    bucket_totals = bucketed.groupBy(key, "_slice").agg(
        F.min(F.struct(*order_by)).alias("_first"), *sums
    )
    preceding_window = (
        Window.partitionBy(key)
        .orderBy("_first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_over = F.struct(
        *(
            F.coalesce(F.sum(name).over(preceding_window), F.lit(0)).alias(name)
            for name in value_exprs
        )
    )
    joined = bucketed.join(
        bucket_totals.select(key, "_slice", carry_over.alias("_carried")).hint("merge"),
        [key, "_slice"],
    )

    bucket_window = (
        Window.partitionBy(key, "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = {
        name: F.col("_carried")[name] + F.sum(F.expr(expr)).over(bucket_window)
        for name, expr in value_exprs.items()
    }
    return joined.withColumns(totals).select(
        *dict.fromkeys([*df.columns, *value_exprs])
    )


def with_row_numbers(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_column: str
) -> DataFrame:
    """Add consecutive 64-bit row numbers within each group, starting at 1."""
    return with_running_aggregates(df, keys, order_by, {output_column: (F.sum, "1L")})


def _sample_range_boundaries(sort_keys: DataFrame) -> list[Row]:
    """Return ascending boundaries that split the rows into buckets of similar size, using a bounded sample.

    The boundaries only affect load balancing, never the result.
    """
    spark = sort_keys.sparkSession
    row_count = sort_keys.count()
    min_buckets = min(
        shuffle_partitions(spark), 2 * spark.sparkContext.defaultParallelism
    )
    num_buckets = min(max(min_buckets, row_count // _MAX_ROWS_PER_SLICE), _MAX_SLICES)
    sample_size = min(num_buckets * _SAMPLES_PER_SLICE, _MAX_SAMPLES)
    sample = sort_keys.sample(
        sample_size / max(row_count, sample_size), seed=0
    ).collect()
    sample.sort(key=lambda row: [(value is not None, value) for value in row])
    return (
        [sample[len(sample) * i // num_buckets] for i in range(1, num_buckets)]
        if sample
        else []
    )


def _with_range_bucket(df: DataFrame, boundaries: list[Row]) -> DataFrame:
    """Add the bucket index `_slice`: the number of boundaries at or before the row's sort key, `_point`.

    Uses a binary search with one projection per level.
    """
    sort_key_type = df.schema["_point"].dataType.simpleString()
    bucketed = df.selectExpr("*", "0 AS _slice")
    for stride in (2**power for power in reversed(range(len(boundaries).bit_length()))):
        pivots_json = json.dumps(
            [boundary.asDict() for boundary in boundaries[stride - 1 :: 2 * stride]],
            default=str,
        )
        pivot = f"get(from_json({quote(pivots_json)}, 'ARRAY<{sort_key_type}>'), int(_slice DIV {2 * stride}))"
        bucketed = bucketed.selectExpr(
            "* EXCEPT (_slice)",
            f"_slice + IF({pivot} <= _point, {stride}, 0) AS _slice",
        )
    return bucketed
