"""Cross-validation on soft labels to select the linear classifier's n-gram order and regularization penalty."""

from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keymood.functions.measures import NEUTRAL, cross_entropy
from keymood.models.linear import with_features
from keymood.models.linear_training import PASSES, Learner, learn, shard_examples
from keymood.models.versions import ModelStore
from keymood.session import cached, create_small_df

NGRAM_CHOICES = (1, 2)
PENALTY_CHOICES = {"weak": 0.001, "strong": 0.3}

_RESULT_SCHEMA = "max_ngram INT, penalty STRING, examples BIGINT, loss DOUBLE, baseline_loss DOUBLE, chosen BOOLEAN"


class _Candidate(NamedTuple):
    max_ngram: int
    penalty: str
    loss: float | None


def tune_classifier(
    examples: DataFrame, store: ModelStore, key: str = "id", num_folds: int = 3
) -> DataFrame:
    """Return each candidate's cross-validated loss, after refitting the best one on all examples and saving it.

    `examples` must have a unique `key`, `cleaned`, `label` and `created_utc`. Folds are assigned by
    `created_utc` modulo `num_folds`. The baseline predicts the mean label of the training folds.
    """
    fold = F.pmod("created_utc", F.lit(num_folds)).alias("fold")
    with cached(
        shard_examples(examples.select(key, "cleaned", "label", fold), key)
    ) as shards:
        fold_sizes, baseline_loss = _fold_sizes_and_baseline(shards, num_folds)
        candidates = [
            candidate
            for n in NGRAM_CHOICES
            for candidate in _cross_validate(shards, n, fold_sizes)
        ]
        best = min(candidates, key=lambda candidate: candidate.loss or 0.0)
        learner = Learner(penalty=PENALTY_CHOICES[best.penalty])
        [refitted] = learn(
            [learner], with_features(shards, best.max_ngram), passes=PASSES
        )
    store.save(refitted.as_version(best.max_ngram), ["final"])
    common_fields = {"examples": sum(fold_sizes), "baseline_loss": baseline_loss}
    rows = [
        {**candidate._asdict(), **common_fields, "chosen": candidate is best}
        for candidate in candidates
    ]
    return create_small_df(examples.sparkSession, rows, _RESULT_SCHEMA)


def _cross_validate(
    shards: DataFrame, max_ngram: int, fold_sizes: list[int]
) -> list[_Candidate]:
    """Cross-validate each penalty for one `max_ngram`. All penalties and folds share the same passes over the data."""
    trials = list(
        product(PENALTY_CHOICES, (fold for fold, size in enumerate(fold_sizes) if size))
    )
    if not trials:
        return [_Candidate(max_ngram, penalty, None) for penalty in PENALTY_CHOICES]
    holdout_filters = [F.col("fold") == fold for _, fold in trials]
    with cached(
        with_features(shards, max_ngram).select("features", "label", "fold")
    ) as featurized:
        learners = [Learner(penalty=PENALTY_CHOICES[penalty]) for penalty, _ in trials]
        trained = learn(
            learners,
            featurized,
            [~is_holdout for is_holdout in holdout_filters],
            PASSES,
        )
        evaluated = learn(trained, featurized, holdout_filters, learning_rate=0.0)
    losses = dict.fromkeys(PENALTY_CHOICES, 0.0)
    for (penalty, fold), learner in zip(trials, evaluated):
        losses[penalty] += learner.loss * fold_sizes[fold] / sum(fold_sizes)
    return [_Candidate(max_ngram, penalty, loss) for penalty, loss in losses.items()]


def _fold_sizes_and_baseline(
    shards: DataFrame, num_folds: int
) -> tuple[list[int], float | None]:
    """Return the fold sizes and baseline loss. The loss is linear in the label, so per-fold mean labels suffice."""
    fold_sizes, total_loss = [], F.lit(0.0)
    for fold in range(num_folds):
        train_mean, test_mean = (
            f"coalesce(avg(IF(fold {op} {fold}, label, NULL)), {NEUTRAL}D)"
            for op in ("!=", "=")
        )
        fold_sizes.append(F.count_if(F.col("fold") == fold))
        total_loss += fold_sizes[-1] * cross_entropy(train_mean, test_mean)
    return tuple(
        shards.agg(F.array(*fold_sizes), F.try_divide(total_loss, F.count("*"))).first()
    )
