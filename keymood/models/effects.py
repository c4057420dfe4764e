"""Estimate keyword sentiment while controlling for the communities that discuss each keyword.

The model is sentiment = mean + keyword effect + community effect (`mood`), with a ridge penalty on both
effects. Given the community effects, the keyword effects have a closed form. Substituting it leaves a linear
system over communities, which is solved by preconditioned conjugate gradients. Every vector is stored in a
DataFrame; only scalar aggregates are collected to the driver.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keymood.operators.salting import HotKeys
from keymood.session import materialize, replace_materialized


def adjusted_sentiment(
    comment_keywords: DataFrame, penalty: float = 5.0, tolerance: float = 1e-5
) -> DataFrame:
    """Return each keyword's comment count, raw mean sentiment, and mean adjusted for community effects.

    The adjusted value is within `tolerance` of the exact optimum.
    """
    observations = comment_keywords.dropna(subset="subreddit")
    cells = materialize(
        _aggregate_by(
            observations,
            ["keyword", "subreddit"],
            n="count(*)",
            summed="sum(sentiment)",
        )
    )
    mean = cells.selectExpr("sum(summed) / sum(n)").first()[0] or 0.0
    system = _CommunityEffectSystem(
        cells.selectExpr("*", f"summed - n * {mean}D AS excess"), penalty
    )
    return _aggregate_by(
        system.cells_with(system.solve(tolerance)),
        ["keyword"],
        total="sum(n)",
        mean_sentiment="sum(summed) / sum(n)",
        adjusted_sentiment=f"{mean}D + sum(excess - n * mood) / {system.weight}",
    )


class _CommunityEffectSystem:
    """The linear system for the community effects, stored as one cell per (keyword, community) pair.

    In each cell, `n` is the observation count and `excess` is the sum of sentiment deviations from the global mean.
    """

    def __init__(self, cells: DataFrame, penalty: float):
        self._cells = cells
        self._penalty = f"{penalty}D"
        # The ridge penalty is equivalent to that many pseudo-observations with zero effect.
        self.weight = f"(sum(n) + {self._penalty})"
        self._hot_keywords = HotKeys(cells, ["keyword"])
        self._hot_communities = HotKeys(cells, ["subreddit"])

    def cells_with(self, community_df: DataFrame) -> DataFrame:
        return self._hot_communities.join(self._cells, community_df)

    def solve(self, tolerance: float) -> DataFrame:
        """Solve for the community effects and return `subreddit` and `mood`.

        The matrix has no positive off-diagonal entries, so the error in each effect is bounded by the
        largest ratio of an absolute residual to its row sum.
        """
        stored = materialize(self._first_state())
        state, prev_sq_norm = stored, float("inf")
        while True:
            sq_norm, error = state.selectExpr(
                "sum(pow(residual, 2) / diagonal)", "max(abs(residual) / row_sum)"
            ).first()
            if error is None or error <= tolerance:
                return state.select("subreddit", "mood")
            direction = F.expr(
                f"residual / diagonal + {sq_norm / prev_sq_norm}D * direction"
            )
            state = stored = replace_materialized(
                stored, self._with_product(state.withColumn("direction", direction))
            )
            alpha = sq_norm / state.selectExpr("sum(direction * product)").first()[0]
            state = state.withColumns(
                {
                    "mood": F.expr(f"mood + {alpha}D * direction"),
                    "residual": F.expr(f"residual - {alpha}D * product"),
                }
            )
            prev_sq_norm = sq_norm

    def _first_state(self) -> DataFrame:
        keywords = _aggregate_by(
            self._cells,
            ["keyword"],
            effect=f"sum(excess) / {self.weight}",
            keyword_weight=self.weight,
        )
        return _aggregate_by(
            self._hot_keywords.join(self._cells, keywords),
            ["subreddit"],
            mood="0D",
            direction="0D",
            residual="sum(excess - n * effect)",
            weight=self.weight,
            diagonal=f"{self.weight} - sum(n / keyword_weight * n)",
            row_sum=f"{self._penalty} * (1 + sum(n / keyword_weight))",
        )

    def _with_product(self, state: DataFrame) -> DataFrame:
        """Set `product` to the matrix-vector product: weighted `direction` minus the part keyword effects absorb."""
        joined = self.cells_with(state.select("subreddit", "direction"))
        keywords = _aggregate_by(
            joined, ["keyword"], effect=f"sum(n * direction) / {self.weight}"
        )
        absorbed = _aggregate_by(
            self._hot_keywords.join(self._cells, keywords),
            ["subreddit"],
            absorbed="sum(n * effect)",
        )
        product = F.expr("weight * direction - absorbed")
        return (
            state.join(absorbed, "subreddit")
            .withColumn("product", product)
            .drop("absorbed")
        )


def _aggregate_by(df: DataFrame, keys: list[str], **aggregates: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in aggregates.items())
    )
