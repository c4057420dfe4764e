"""Small relational helpers that reduce each group on the map side to limit the cost of hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Return the latest full row per key by `order`, preserving nulls. `count_as` adds the key's row count."""
    value_cols = ", ".join(f"`{name}`" for name in df.columns if name not in keys)
    counts = [F.count("*").alias(count_as)] if count_as else []
    latest = df.groupBy(*keys).agg(
        F.expr(f"max_by(struct({value_cols}), struct({', '.join(order)})) AS _row"),
        *counts,
    )
    return latest.select(
        *("_row.*" if name == "_row" else name for name in latest.columns)
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top `limit` rows of each group, with a 1-based row number in `place`.

    Spark applies the limit in every map task too, so a group shuffles at most `limit` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(F.col("place") <= limit)


def evaluate_once(df: DataFrame, *columns: str) -> DataFrame:
    """Block predicate pushdown so that downstream filters do not recompute `columns`.

    Spark pushes a filter below a projection by inlining the projection's expressions, which
    duplicates expensive text and JSON processing. A filter on a generator's output cannot be pushed below it.
    """
    column_list = ", ".join(f"`{name}`" for name in columns)
    generated = df.selectExpr(
        f"* EXCEPT ({column_list})", f"inline(array(struct({column_list})))"
    )
    return (
        generated if generated.columns == df.columns else generated.select(*df.columns)
    )
