"""Tests that skew-aware operators match their standard equivalents and distribute hot keys across partitions."""

import random
import re
from collections import Counter, defaultdict
from itertools import pairwise, permutations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from keymood.operators.associations import KeywordBaskets
from keymood.operators.communities import community_preferences
from keymood.operators.components import connected_components
from keymood.operators.running import (
    with_row_numbers,
    with_running_aggregates,
    with_running_sums,
)
from keymood.operators.salting import HotKeys
from tests.support import (
    assert_rows_equal,
    collect_plan_row_counts,
    get_query_plan,
    to_row_tuples,
    table,
)

NUM_ROWS = 30_000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which half of the rows share one hot key and a tenth have a null key."""
    key_expr = (
        "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 10 != 1 THEN string(id % 997) END"
    )
    return spark.range(NUM_ROWS).selectExpr(
        "xxhash64(id) AS seq", f"{key_expr} AS key", "nullif(id % 7, 3) AS amount"
    )


@pytest.fixture
def fixed_shuffles(spark):
    """Disable automatic broadcast joins and AQE partition coalescing to mimic plans for large inputs."""
    overrides = {
        "adaptive.enabled": "false",
        "autoBroadcastJoinThreshold": "-1",
        "shuffle.partitions": "16",
    }
    original_conf = {name: spark.conf.get(f"spark.sql.{name}") for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(f"spark.sql.{name}", value)
    yield
    for name, value in original_conf.items():
        spark.conf.set(f"spark.sql.{name}", value)


def get_max_partition_rows(df):
    return max(
        Counter(
            df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pylist()
        ).values()
    )


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("include_current", [True, False])
def test_running_aggregates_match_standard_window(skewed, keys, include_current):
    frame_end = Window.currentRow if include_current else -1
    window = (
        Window.partitionBy(*keys)
        .orderBy("seq")
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )
    expected_df = skewed.withColumns(
        {"sum": F.sum("amount").over(window), "last": F.max("seq").over(window)}
    )
    result_df = with_running_aggregates(
        skewed,
        keys,
        ["seq"],
        {"sum": (F.sum, "amount"), "last": (F.max, "seq")},
        include_current,
    )
    assert_rows_equal(result_df, to_row_tuples(expected_df))


def test_row_numbering_distributes_hot_key(skewed, fixed_shuffles):
    assert (
        get_max_partition_rows(with_row_numbers(skewed, ["key"], ["seq"], "n"))
        < NUM_ROWS / 5
    )


def test_running_sums_match_standard_window_and_distribute_hot_key(
    skewed, fixed_shuffles
):
    non_null_df = skewed.dropna()
    result_df = with_running_sums(
        non_null_df, "key", ["seq"], {"sum": "amount"}, skewed
    )
    assert_rows_equal(
        result_df,
        to_row_tuples(
            non_null_df.withColumn(
                "sum", F.sum("amount").over(Window.partitionBy("key").orderBy("seq"))
            )
        ),
    )
    assert get_max_partition_rows(result_df) < NUM_ROWS / 4


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    right_df = table(
        spark,
        "key STRING, name STRING",
        [("hot", "a"), ("hot", "b"), ("5", "c"), (None, "d"), ("x", "e")],
    )
    assert_rows_equal(
        HotKeys(skewed, ["key"]).join(skewed, right_df, how),
        to_row_tuples(skewed.join(right_df, "key", how)),
    )


def test_salted_join_distributes_hot_key(skewed, fixed_shuffles):
    right_df = skewed.groupBy("key").count()
    assert get_max_partition_rows(skewed.join(right_df, "key")) >= NUM_ROWS / 2
    assert (
        get_max_partition_rows(
            HotKeys(skewed, ["key"], rows_per_part=500).join(skewed, right_df)
        )
        < NUM_ROWS / 5
    )


def test_salted_join_rejects_join_types_that_preserve_replicated_side(skewed):
    with pytest.raises(ValueError, match="full"):
        HotKeys(skewed, ["key"]).join(skewed, skewed, "full")


def test_connected_components_on_long_chain_and_star_graph(spark):
    chain = random.Random(0).sample(range(300), 300)
    edges = [
        *pairwise(chain),
        *((2000, leaf) for leaf in range(1000, 1200)),
        (5000, 5000),
        (chain[1], chain[0]),
    ]
    expected = [(node, 0) for node in range(1, 300)] + [
        (node, 1000) for node in [*range(1001, 1200), 2000]
    ]
    assert_rows_equal(
        connected_components(table(spark, "a INT, b INT", edges), "a", "b"), expected
    )


def make_keyword_baskets(spark, comments):
    return KeywordBaskets(
        table(spark, "keywords ARRAY<STRING>, is_positive BOOLEAN", comments)
    )


@pytest.mark.parametrize("seed", [1, 2])
def test_related_keywords_and_topics_match_brute_force_pair_counts(spark, seed):
    rng = random.Random(seed)
    lengths = (rng.choice([1, 3, 6, 150]) for _ in range(60))
    keyword_sets = [
        sorted({f"k{int(rng.paretovariate(0.25))}" for _ in range(length)})
        for length in lengths
    ]
    comments = [
        (keywords, rng.random() < 0.5)
        for keywords in keyword_sets
        for _ in range(rng.choice([1, 1, 2, 5]))
    ]
    keyword_counts = Counter(
        keyword for keywords, _ in comments for keyword in keywords
    )
    pair_counts = Counter(
        pair for keywords, _ in comments for pair in permutations(keywords, 2)
    )
    positive_counts = Counter(
        pair
        for keywords, is_positive in comments
        if is_positive
        for pair in permutations(keywords, 2)
    )
    partners = defaultdict(list)
    components = {keyword: {keyword} for keyword in keyword_counts}
    for (a, b), count in pair_counts.items():
        union_count = keyword_counts[a] + keyword_counts[b] - count
        if count >= 2:
            partners[a].append((b, count, positive_counts[a, b], count / union_count))
        if count >= 2 and 10 * count >= union_count and b not in components[a]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))

    baskets = make_keyword_baskets(spark, comments)
    ranked = {
        keyword: sorted(candidates, key=lambda p: (-p[3], -p[1], p[0]))[:3]
        for keyword, candidates in partners.items()
    }
    expected = [
        (keyword, rank, *partner)
        for keyword, top_partners in ranked.items()
        for rank, partner in enumerate(top_partners, 1)
    ]
    assert_rows_equal(baskets.related(places=3), expected)
    expected_topics = [
        (keyword, min(component)) for keyword, component in components.items()
    ]
    assert_rows_equal(baskets.topics().select("keyword", "topic"), expected_topics)


def test_large_duplicate_comments_avoid_pair_explosion(spark):
    keywords = [f"k{n:05}" for n in range(20_000)]
    related_df = make_keyword_baskets(
        spark, [(keywords, True)] * 3 + [(keywords[-2:], False)]
    ).related(places=1)
    expected = {
        **dict.fromkeys(keywords, keywords[0]),
        keywords[0]: keywords[1],
        **dict(permutations(keywords[-2:])),
    }
    assert_rows_equal(related_df.select("keyword", "partner"), expected.items())


def test_large_near_duplicate_comments_avoid_pair_explosion(spark):
    keywords = [f"k{n:05}" for n in range(20_000)]
    baskets = make_keyword_baskets(
        spark, [([*keywords[10 * i :], f"own{i}"], True) for i in range(5)]
    )
    related_df = baskets.related(places=1)
    assert (
        max(row_count for _, row_count in collect_plan_row_counts(related_df)) < 200_000
    )
    group_starts = {n: min(n // 10 * 10, 40) for n in range(10, 20_000)}
    expected = [
        (keywords[n], keywords[start + (n == start)], start // 10 + 1)
        for n, start in group_starts.items()
    ]
    assert_rows_equal(related_df.select("keyword", "partner", "together"), expected)
    assert_rows_equal(
        baskets.topics().filter("topic_size > 1").drop("keyword").distinct(),
        [("k00010", 19_990, 5, 5)],
    )


def test_community_preferences_salt_hot_keyword_and_subreddit_key(spark):
    comparisons_df = spark.range(8000).selectExpr(
        "id AS comparison_id", "explode(array('tea', 'k' || id)) AS keyword"
    )
    mentions_df = comparisons_df.selectExpr(
        "keyword", "'big' AS subreddit", "keyword = 'tea' AS is_positive"
    )
    preferences_df = community_preferences(comparisons_df, mentions_df, min_mentions=1)
    assert re.search(
        r"Join \[wide#\d+, subreddit#\d+, _salt", get_query_plan(preferences_df)
    )
    assert_rows_equal(
        preferences_df, [(f"k{n}", "tea", 1, 1, 0, 1, 0) for n in range(8000)]
    )
