"""Document fingerprinting with closed syncmers, using only built-in SQL functions.

See Edgar, "Syncmers are more sensitive than minimizers for selecting conserved k-mers", 2021. A k-mer (a substring of
k characters) is an anchor if its first or last s-mer has the minimum hash among its s-mers. Selection depends only on
the k-mer itself, so a passage has the same anchors wherever it occurs. Any k - s consecutive k-mers contain an anchor,
so texts with a common substring of 2k - s - 1 characters share one. About 2 in k - s + 1 k-mers are anchors.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keymood.functions.sql_text import bind
from keymood.llm.text_sql import slice_code_points, encode_code_points

_RUNS_PER_CHUNK = 32
_WHOLE_TEXT = -1


def document_anchors(
    docs: DataFrame, keys: Sequence[str] = ("doc_id",), k: int = 20, s: int = 5
) -> DataFrame:
    """Return `keys` and `anchors`, the fingerprint of `text`: each anchor's zero-based `position` and `hash`, in order.

    A k-mer also qualifies if its first or last s-mer ties for the minimum hash. A text too short to have an anchor is
    used whole as a single anchor, and a null or empty text has none. Rows with equal keys, including null keys, are
    merged into one row with deduplicated anchors.
    """
    if not 0 < s < k:
        raise ValueError("the inner length s must be positive and less than k")
    found = F.sort_array(
        F.collect_list(F.when(F.col("position") >= 0, F.struct("position", "hash")))
    ).alias("found")
    fallback = F.expr(f"min(IF(position = {_WHOLE_TEXT}, hash, NULL)) AS whole")
    df = (
        _anchor_rows(docs, keys, k, s)
        .groupBy(*keys)
        .agg(found, fallback, F.expr("count_if(position < 0) AS rows"))
    )
    anchors = """CASE
        WHEN size(found) = 0 AND whole IS NOT NULL THEN array(named_struct('position', 0, 'hash', whole))
        WHEN rows > 1 THEN filter(found, (anchor, i) -> NOT anchor <=> get(found, i - 1))
        ELSE found
    END"""
    return df.select(*keys, F.expr(anchors).alias("anchors"))


def _anchor_rows(docs: DataFrame, keys: Sequence[str], k: int, s: int) -> DataFrame:
    """Return one row per anchor, plus a fallback row per text that is used if it has no anchors.

    Spark interprets lambdas but generates code for filters. Each text is therefore split into overlapping chunks
    whose s-mers are hashed once, and anchors are selected by a filter over the positions in each chunk.
    """
    last = k - s
    step = max(_RUNS_PER_CHUNK, last)
    starts = f"sequence(0, greatest(0, int(length(encoded) DIV 4) - {k}), {step})"
    chunks = f"transform({starts}, start -> {slice_code_points('encoded', 'start', step + k - 1)})"
    exploded_chunks = F.posexplode_outer(
        F.expr(bind("encoded", encode_code_points("coalesce(text, '')"), chunks))
    )
    smer_hashes = ", ".join(
        f"xxhash64({slice_code_points('chunk', str(start), s)})"
        for start in range(step + last)
    )

    def is_minimum(smer_hash: str) -> str:
        return (
            " AND ".join(
                f"{smer_hash} <= inner[i + {offset}]" for offset in range(1, last)
            )
            or "true"
        )

    is_closed = f"IF(inner[i] <= inner[i + {last}], {is_minimum('inner[i]')}, {is_minimum(f'inner[i + {last}]')})"
    hashed = f"IF(i >= 0, xxhash64({slice_code_points('chunk', 'i', k)}), IF(length(chunk) > 0, xxhash64(chunk), NULL))"
    return (
        docs.select(*keys, exploded_chunks.alias("chunk_no", "chunk"))
        .withColumn("inner", F.expr(f"array({smer_hashes})"))
        .withColumn("i", F.expr(f"explode(sequence({_WHOLE_TEXT}, {step - 1}))"))
        .filter(
            f"IF(i = {_WHOLE_TEXT}, chunk_no = 0, 4 * (i + {k}) <= length(chunk) AND {is_closed})"
        )
        .selectExpr(*keys, f"chunk_no * {step} + i AS position", f"{hashed} AS hash")
    )


def format_fingerprint(hashes: Column) -> Column:
    """Concatenate the anchor hashes in order, each as 16 lowercase hexadecimal digits."""
    return F.lower(
        F.array_join(
            F.transform(hashes, lambda value: F.lpad(F.hex(value), 16, "0")), ""
        )
    )


def jaccard_similarity(hashes: Column, other_hashes: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, from 0 to 1. Two empty fingerprints score 1."""
    intersection = F.array_intersect(hashes, other_hashes)
    union = F.array_union(hashes, other_hashes)
    return F.coalesce(F.try_divide(F.size(intersection), F.size(union)), F.lit(1.0))


def matched_positions(anchors: Column, other_anchors: Column) -> Column:
    """Return `position` and `other_position` for every anchor that occurs exactly once in each text, in order.

    Consecutive matches with the same position difference identify a shared passage and its offset between the texts.
    """

    def tag_side(col: Column, side: int) -> Column:
        return F.transform(
            col,
            lambda anchor: F.struct(
                anchor["hash"], F.lit(side).alias("side"), anchor["position"]
            ),
        )

    def find_matches(merged: Column) -> Column:
        def match_anchor(anchor: Column, index: Column) -> Column:
            before, candidate, after = (
                F.get(merged, index + offset) for offset in (-1, 1, 2)
            )
            is_pair = (anchor["hash"] == candidate["hash"]) & (
                anchor["side"] < candidate["side"]
            )
            is_duplicate = anchor["hash"].eqNullSafe(before["hash"]) | anchor[
                "hash"
            ].eqNullSafe(after["hash"])
            positions = F.struct(
                anchor["position"].alias("position"),
                candidate["position"].alias("other_position"),
            )
            return F.when(is_pair & ~is_duplicate, positions)

        return F.sort_array(F.array_compact(F.transform(merged, match_anchor)))

    return F.transform(
        F.array(
            F.sort_array(F.concat(tag_side(anchors, 0), tag_side(other_anchors, 1)))
        ),
        find_matches,
    )[0]
