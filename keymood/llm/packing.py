"""Pack document pieces into fixed-capacity training sequences with minimal padding.

Pieces of equal length are interchangeable, so one plan for the whole corpus is built from its length histogram, which
has at most `capacity` entries. Each piece is then joined to the plan by its length and its rank within that length.
"""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keymood.llm.frames import temp_column_name, with_struct_fields
from keymood.llm.packing_plan import Placement, plan_packing
from keymood.session import materialize, create_small_df


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 1024,
    groups: int = 384,
    small_share: float = 1 / 3,
) -> DataFrame:
    """Add a contiguous, zero-based `sequence_id` and the `offset` within that sequence, based on each row's `length`.

    Every row is packed, including duplicates. Lengths must be between 1 and `capacity`. Sequences with adjacent
    ids contain pieces of similar lengths, so shuffle them for training. For `groups` and
    `small_share`, see `plan_packing`.
    """
    row_id = F.monotonically_increasing_id().alias("row")
    indexed_df = materialize(
        pieces.select(
            F.struct("*").alias("piece"), F.col("length").cast("long"), row_id
        )
    )
    is_valid = F.col("length").between(1, capacity)
    counts = dict(
        indexed_df.groupBy(F.when(is_valid, F.col("length"))).count().collect()
    )
    if None in counts:
        raise ValueError(
            f"{counts[None]} pieces have no length between 1 and {capacity}"
        )

    placements = [
        placement._asdict()
        for placement in plan_packing(counts, capacity, groups, small_share)
    ]
    plan_df = create_small_df(
        pieces.sparkSession,
        placements,
        ", ".join(f"{name} LONG" for name in Placement._fields),
    )
    index = F.col("rank") - F.col("first_rank")
    position_col = temp_column_name()
    joined_df = (
        _rank_within_length(indexed_df, counts)
        .join(F.broadcast(plan_df), "length")
        .filter((index >= 0) & (index < F.col("pieces")))
    )
    position = F.struct(
        F.expr("first_sequence + (rank - first_rank) DIV per_sequence").alias(
            "sequence_id"
        ),
        (F.col("first_offset") + index % F.col("per_sequence") * F.col("length")).alias(
            "offset"
        ),
    )
    return with_struct_fields(
        joined_df.select("piece.*", position.alias(position_col)), F.col(position_col)
    ).drop(position_col)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per `sequence_id`, with its pieces' `doc_ids`, `offsets` and concatenated `ids`."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    token_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    columns = (
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
        token_ids.alias("ids"),
    )
    return packed_df.groupBy("sequence_id").agg(parts).select("sequence_id", *columns)


def _rank_within_length(df: DataFrame, counts: Mapping[int, int]) -> DataFrame:
    """Add a zero-based `rank` that numbers the pieces of each length in random order.

    To avoid skew, the n pieces of each length are salted into about sqrt(n) buckets. The window within a bucket and
    the window over the bucket counts then each process about sqrt(n) rows, even when most pieces are full-length.
    """
    bucket_rows = [
        {"length": length, "cells": math.isqrt(count)}
        for length, count in counts.items()
    ]
    buckets_df = F.broadcast(
        create_small_df(df.sparkSession, bucket_rows, "length LONG, cells LONG")
    )
    salted_df = df.join(buckets_df, "length").withColumn(
        "cell", F.pmod(F.xxhash64("row"), "cells")
    )
    bucket_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("cell")
    ) - F.col("count")
    offsets_df = (
        salted_df.groupBy("length", "cell")
        .count()
        .select("length", "cell", bucket_offset.alias("base"))
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy("length", "cell").orderBy(F.hash("row"), "row")
    )
    return salted_df.join(offsets_df, ["length", "cell"]).withColumn(
        "rank", F.col("base") + rank_in_bucket - 1
    )
