"""Salted joins that mitigate skew by spreading the rows of a hot key over many tasks."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keymood.functions.sql_text import constant_lookup
from keymood.session import shuffle_partitions

_PARTS_PER_PARTITION = 4
_SAMPLES_PER_PART = 20

# Any key beyond this limit holds less than 1/2000 of the rows and is joined without salting.
_MAX_HOT_KEYS = 2000


class HotKeys:
    """Join keys with too many rows for one task, detected by sampling a table.

    Hot keys only affect load balancing, never the join result. They can therefore be detected once
    and reused across joins, or detected on a cheaper table with the same distribution.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], rows_per_part: int = 2000):
        self._keys = list(keys)
        self._key_hash = f"string(xxhash64({', '.join(f'`{key}`' for key in keys)}))"
        max_buckets = shuffle_partitions(df.sparkSession) * _PARTS_PER_PARTITION
        fraction = min(1.0, _SAMPLES_PER_PART / rows_per_part)
        sample_counts = (
            df.sample(fraction, seed=0).groupBy(F.expr(self._key_hash)).count()
        )
        min_bucket_size = rows_per_part * fraction
        top_key_counts = dict(
            sample_counts.filter(f"count > {min_bucket_size}")
            .orderBy(F.desc("count"))
            .take(_MAX_HOT_KEYS)
        )
        bucket_size = max(min_bucket_size, sum(top_key_counts.values()) / max_buckets)
        self.parts = {
            key: math.ceil(count / bucket_size)
            for key, count in top_key_counts.items()
            if count > bucket_size
        }

    def join(self, left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
        """Join on the keys, salting hot keys in `left` and replicating the matching `right` rows for each salt."""
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(f"a {how} join cannot be salted")
        if not self.parts:
            return left.join(right, self._keys, how)
        num_buckets = F.expr(
            f"coalesce({constant_lookup(self.parts, 'INT')(self._key_hash)}, 1)"
        )
        # Derive the salt from the row's content so that it is deterministic across task retries.
        hashable_columns = [
            name
            for name, dtype in left.dtypes
            if "map<" not in dtype and "variant" not in dtype
        ]
        salted = left.withColumn(
            "_salt", F.pmod(F.xxhash64(*hashable_columns), num_buckets)
        )
        replicated = right.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_buckets - 1))
        )
        return salted.join(replicated, [*self._keys, "_salt"], how).drop("_salt")


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed `left` with `right`. Makes an extra pass over `left` to detect hot keys."""
    return HotKeys(left, keys).join(left, right, how)
