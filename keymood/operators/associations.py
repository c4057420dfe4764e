"""Keyword co-occurrence: related keywords and topic clusters.

Counts are exact and comments are never truncated, but several optimizations avoid generating every pair:

- Comments with the same keyword set are collapsed into one weighted basket.
- Keywords that occur in only one comment cannot reach the minimum support of two and are pruned.
- Keywords that occur in exactly the same comments form an equivalence class (the `twins` column) and have the same
  counts with every partner. Ties are broken by name, so only the first few of each class are paired. This reduces
  near-duplicates of a long comment to a few keywords each.
- Each pair is generated only from its rarer keyword, so the most frequent keywords are the cheapest.
- Two keywords that co-occur in two baskets also co-occur outside the rarer one's longest basket (the prefix
  filter of set-similarity joins). That basket therefore generates no candidates; it is only probed for candidates
  from other baskets. The cost of a very long comment, or many duplicates of it, is roughly linear in its length.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keymood.operators.components import connected_components
from keymood.operators.keyed import top_per_group
from keymood.operators.mentions import sum_counts, tally
from keymood.operators.salting import HotKeys, salted_join
from keymood.session import materialize, shuffle_partitions

MIN_TOGETHER = 2

_QUERIES_PER_ROW = 64


class KeywordBaskets:
    """The distinct keyword sets of a comments DataFrame with `keywords` and `is_positive` columns."""

    def __init__(self, comments: DataFrame):
        basket_counts = tally(comments, F.sort_array("keywords").alias("keywords"))
        baskets = materialize(
            basket_counts.withColumn("basket", F.monotonically_increasing_id())
        )
        exploded = baskets.withColumn("length", F.size("keywords")).withColumn(
            "keyword", F.explode("keywords")
        )
        self._members = exploded.select("basket", "keyword", "positive", "total")
        self._popular = HotKeys(self._members, ["keyword"])
        # Fingerprint each keyword's set of baskets with two 64-bit checksums.
        checksums = (
            F.bit_xor(F.xxhash64(F.lit(seed), "basket")).alias(f"sum{seed}")
            for seed in range(2)
        )
        self._keywords = materialize(
            exploded.groupBy("keyword").agg(
                F.sum("total").alias("uses"),
                F.sum("positive").alias("liked"),
                F.max_by("basket", "length").alias("longest"),
                F.struct(*checksums).alias("twins"),
            )
        )
        self._repeated = self._keywords.filter(F.col("uses") >= MIN_TOGETHER)

    def related(self, places: int = 10) -> DataFrame:
        """Return each keyword's top `places` partners by the Jaccard similarity (`overlap`) of their comment sets."""
        both_directions = F.array(
            F.struct("keyword", "partner"),
            F.struct(
                F.col("partner").alias("keyword"), F.col("keyword").alias("partner")
            ),
        )
        representatives = self._first_twins(places + 1)
        directed = self._meetings(representatives, places).select(
            F.inline(both_directions),
            "together",
            "positive",
            (F.col("together") / F.col("either")).alias("overlap"),
        )
        ranked = top_per_group(
            directed,
            ["keyword"],
            [F.desc("overlap"), F.desc("together"), "partner"],
            places,
        )
        # An unpaired keyword's equivalence class has enough representatives to supply all its top partners.
        unpaired = self._repeated.join(representatives, "keyword", "left_anti")
        partners = representatives.filter(F.col("place") <= places).selectExpr(
            "twins", "place", "keyword AS partner"
        )
        inferred_pairs = HotKeys(self._repeated, ["twins"]).join(unpaired, partners)
        return ranked.select(
            "keyword", "place", "partner", "together", "positive", "overlap"
        ).union(
            inferred_pairs.select(
                "keyword", "place", "partner", "uses", "liked", F.lit(1.0)
            )
        )

    def topics(self, max_ratio: int = 10) -> DataFrame:
        """Cluster keywords into connected components, linking pairs with Jaccard similarity >= 1 / `max_ratio`.

        A topic is named after its first keyword in sort order, and counts each comment once.
        """
        # The first predicate is implied by the second, but Spark can push it below the aggregation.
        is_edge = (F.col("partner_uses") <= max_ratio * F.col("uses")) & (
            F.col("either") <= max_ratio * F.col("together")
        )
        representatives = self._first_twins(1)
        class_edges = salted_join(
            self._repeated,
            representatives.selectExpr("twins", "keyword AS partner"),
            ["twins"],
        )
        cols = ("keyword", "partner")
        edges = (
            self._meetings(representatives, 1)
            .filter(is_edge)
            .select(*cols)
            .union(class_edges.select(*cols))
        )
        roots = connected_components(edges, *cols)
        assignments = materialize(
            self._keywords.join(
                roots, F.col("keyword") == F.col("node"), "left"
            ).select("keyword", F.coalesce("root", "keyword").alias("topic"))
        )
        baskets = (
            self._popular.join(self._members, assignments)
            .select("topic", "basket", "positive", "total")
            .distinct()
        )
        topic_sizes = assignments.groupBy("topic").agg(F.count("*").alias("topic_size"))
        topic_stats = topic_sizes.join(
            sum_counts(baskets, "topic"), "topic"
        ).withColumnsRenamed({"total": "topic_comments", "positive": "topic_positive"})
        with_stats = salted_join(assignments, topic_stats, ["topic"])
        return with_stats.select(
            "keyword", "topic", "topic_size", "topic_comments", "topic_positive"
        )

    def _first_twins(self, limit: int) -> DataFrame:
        """Return the first `limit` keywords by name per equivalence class with minimum support, ranked in `place`."""
        return materialize(top_per_group(self._repeated, ["twins"], ["keyword"], limit))

    def _meetings(self, keywords: DataFrame, prefix_len: int) -> DataFrame:
        """Return distinct pairs of `keywords` that co-occur in at least two comments, with exact counts.

        A pair that co-occurs only in duplicates of one basket is guaranteed to appear only if it includes one of
        that basket's `prefix_len` rarest keywords. Those keywords are more similar to either member of an
        omitted pair than the members are to each other, so every keyword's top `prefix_len` partners
        are returned and connectivity is preserved.
        """
        pairs = sum_counts(
            self._proposals(keywords, prefix_len),
            "keyword",
            "uses",
            "longest",
            "partner",
            "partner_uses",
        )
        # Force a sort-merge join: Spark underestimates this side from the compressed baskets and would broadcast it.
        longest_counts = self._members.toDF(
            "longest", "partner", "more_positive", "more_total"
        ).hint("merge")
        pair_count = F.col("total") + F.coalesce("more_total", F.lit(0))
        return (
            pairs.join(longest_counts, ["longest", "partner"], "left")
            .withColumns(
                {
                    "together": pair_count,
                    "positive": F.col("positive")
                    + F.coalesce("more_positive", F.lit(0)),
                    "either": F.col("uses") + F.col("partner_uses") - pair_count,
                }
            )
            .filter(F.col("together") >= MIN_TOGETHER)
        )

    def _proposals(self, keywords: DataFrame, prefix_len: int) -> DataFrame:
        """Pair each keyword with the more frequent ones in its baskets, with zero counts for its longest basket."""
        rarest_first = F.sort_array(
            F.collect_list(F.struct("uses", "keyword", "longest"))
        )
        baskets = (
            self._popular.join(self._members, keywords)
            .groupBy("basket", "positive", "total")
            .agg(rarest_first.alias("items"))
        )
        items = F.col("items")
        has_duplicates = F.col("total") >= MIN_TOGETHER
        query_indices = F.filter(
            F.sequence(F.lit(0), F.size(items) - 1),
            lambda i: (items[i]["longest"] != F.col("basket"))
            | (has_duplicates & (i < prefix_len)),
        )
        # Split long baskets into chunks and repartition to spread the work across tasks.
        chunk_starts = F.sequence(
            F.lit(1), F.greatest(F.size("seekers"), F.lit(1)), F.lit(_QUERIES_PER_ROW)
        )
        chunks = (
            baskets.withColumn("seekers", query_indices)
            .withColumn("first", F.explode(chunk_starts))
            .withColumn("seekers", F.slice("seekers", F.col("first"), _QUERIES_PER_ROW))
            .repartition(shuffle_partitions(baskets.sparkSession), "basket", "first")
        )
        queries = chunks.withColumn("at", F.explode("seekers")).withColumn(
            "seeker", items[F.col("at")]
        )
        candidates = queries.withColumn(
            "found", F.explode(F.slice(items, F.col("at") + 2, F.size(items)))
        )
        should_count = F.col("seeker.longest") != F.col("basket")
        return candidates.select(
            "seeker.*",
            F.col("found.keyword").alias("partner"),
            F.col("found.uses").alias("partner_uses"),
            *(
                F.when(should_count, F.col(name)).otherwise(0).alias(name)
                for name in ("positive", "total")
            ),
        )
