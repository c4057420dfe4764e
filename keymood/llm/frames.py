"""DataFrame helpers shared across operators."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keymood.operators.salting import salted_join

MAX_BROADCAST_ROWS = 1_000_000


def temp_column_name() -> str:
    """Return a unique temporary column name that cannot collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate `struct_col` once per row and add its fields as top-level columns."""
    temp_name = temp_column_name()
    with_struct = df.withColumn(temp_name, struct_col)
    fields = with_struct.schema[temp_name].dataType.names
    return with_struct.withColumns(
        {field: F.col(temp_name)[field] for field in fields}
    ).drop(temp_name)


def join_lookup_table(
    df: DataFrame,
    join_key: Column,
    lookup: DataFrame,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Left join the value columns of `lookup` onto `df` by `join_key`. Unmatched rows get nulls.

    `lookup` must have a unique `key` column and only fixed-width columns, so that its row count bounds its size. It is
    broadcast if it has at most `max_broadcast_rows` rows. Otherwise both sides are shuffled and hot keys are salted.
    """
    keyed = df.select(F.struct("*").alias("row"), join_key.alias("key"))
    if lookup.count() <= max_broadcast_rows:
        joined = keyed.join(F.broadcast(lookup), "key", "left")
    else:
        joined = salted_join(keyed, lookup, ["key"], "left")
    temp_name = temp_column_name()
    values = F.struct(*lookup.drop("key").columns)
    return with_struct_fields(
        joined.select("row.*", values.alias(temp_name)), F.col(temp_name)
    ).drop(temp_name)
