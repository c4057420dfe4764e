"""Jobs for model training, evaluation and inference."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keymood.models import (
    linear,
    linear_training,
    scoring,
    tuning,
    word_weights,
    wordpiece,
)
from keymood.models.effects import adjusted_sentiment
from keymood.models.network_training import Training, train_network
from keymood.models.scoring import read_network
from keymood.models.tagger import NounTagger, train_tagger
from keymood.models.versions import ModelStore, load_weights
from keymood.operators.cleaning import clean_text
from keymood.operators.enrichment import join_keywords
from keymood.operators.mentions import (
    comment_keywords,
    get_latest_versions,
    filter_scorable_rows,
)
from keymood.plans.inputs import read_bodies, replay_processed_log
from keymood.schemas import NETWORK_WEIGHTS
from keymood.session import (
    repartition_evenly,
    materialize,
    new_scratch_path,
    ensure_min_partitions,
)
from keymood.sources.stored import write_version
from keymood.sources.tables import read_table, read_word_lists
from keymood.streaming.training import StreamTrainer

_SCORED_EXAMPLE = ("held_out", "label", "probability")


def encode_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode each cleaned text as 64 subword token IDs for the sentiment network."""
    encoded = wordpiece.encode_tokens(
        filter_scorable_rows(_processed(spark, tables_dir)),
        _vocabulary(spark, tables_dir),
    )
    return encoded.select("seq", "input_ids", "piece_count")


def score_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every non-empty processed comment with the saved network."""
    scored = scoring.score_comments(
        _read_network_input(spark, tables_dir), read_network(spark, tables_dir)
    )
    return scored.select("seq", "probability")


def predict_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each raw body as free text and return its sentiment, confidence and class (Positive or Negative)."""
    texts = repartition_evenly(read_table(spark, tables_dir, "raw_comments"))
    predictions = scoring.predict_texts(
        texts, read_word_lists(spark, tables_dir), read_network(spark, tables_dir)
    )
    return predictions.select("seq", "sentiment", "confidence", "verdict")


def model_vs_label_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recompute keyword counts with the saved network and report disagreements with the stored labels."""
    return scoring.compare_model_to_labels(
        _read_network_input(spark, tables_dir), read_network(spark, tables_dir)
    )


def select_model(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Rank saved network versions by loss on the labelled comments, and write the ranking and its top entry."""
    output = output or new_scratch_path(spark, "model_selection")
    versions = read_table(spark, tables_dir, "model_checkpoints")
    examples = scoring.labelled_examples(_read_network_input(spark, tables_dir))
    version_metrics = scoring.rank_versions(
        versions, _vocabulary(spark, tables_dir), examples
    )
    ranking = write_version(version_metrics, f"{output}/ranking")
    write_version(ranking.filter(F.col("place") == 1), f"{output}/winner")
    return ranking


def train_classifier(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save a linear classifier on the latest comment versions, then score them all with the reloaded model.

    A fifth of the comments are flagged `held_out` and reserved for evaluation.
    """
    store = ModelStore(
        spark,
        output or new_scratch_path(spark, "classifier"),
        linear.LINEAR_WEIGHTS_SCHEMA,
    )
    examples = ensure_min_partitions(
        materialize(_read_current_examples(spark, tables_dir))
    )
    store.save(
        linear_training.train_classifier(examples.filter(~F.col("held_out")), "id"),
        ["final"],
    )
    return scoring.score_comments(
        examples, linear.LinearClassifier.load(store.read())
    ).select("id", *_SCORED_EXAMPLE)


def tune_classifier(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Tune the linear classifier's features and regularization with 3-fold cross-validation and save the best model."""
    store = ModelStore(
        spark,
        output or new_scratch_path(spark, "tuned_classifier"),
        linear.LINEAR_WEIGHTS_SCHEMA,
    )
    return tuning.tune_classifier(_read_current_examples(spark, tables_dir), store)


def train_on_stream(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Train incrementally on a stream of the processed log, then score all examples with the final model."""
    output = output or new_scratch_path(spark, "stream_training")
    trainer = StreamTrainer(spark, output)
    replay_processed_log(
        spark,
        tables_dir,
        output,
        lambda stream, run: trainer.start(
            scoring.labelled_examples(stream).filter(~F.col("held_out")), run
        ),
    )
    trainer.save_final()
    final_model = linear.LinearClassifier(load_weights(trainer.store.read(), ["final"]))
    examples = scoring.labelled_examples(_processed(spark, tables_dir))
    return scoring.score_comments(examples, final_model).select("seq", *_SCORED_EXAMPLE)


def train_sequence_model(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Run distributed training of the sentiment network and rank its saved versions on held-out comments.

    `output` must be a new path. `model_checkpoints` and `subword_vocab` are written there in the layout scoring expects.
    """
    output = output or new_scratch_path(spark, "network")
    read_table(spark, tables_dir, "subword_vocab").write.parquet(
        f"{output}/subword_vocab.parquet"
    )
    store = ModelStore(spark, f"{output}/versions", NETWORK_WEIGHTS)
    vocabulary = _vocabulary(spark, output)
    examples = scoring.labelled_examples(_processed(spark, tables_dir))
    train_network(examples.filter(~F.col("held_out")), vocabulary, store, Training())
    store.read().write.parquet(f"{output}/model_checkpoints.parquet")
    held_out = scoring.labelled_examples(_read_network_input(spark, tables_dir)).filter(
        "held_out"
    )
    return scoring.rank_versions(
        read_table(spark, output, "model_checkpoints"), vocabulary, held_out
    )


def extract_nouns_in_context(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save a noun tagger on the training split of the tagged texts, then extract nouns from each body."""
    store = ModelStore(
        spark, output or new_scratch_path(spark, "tagger"), linear.LINEAR_WEIGHTS_SCHEMA
    )
    word_lists = read_word_lists(spark, tables_dir)
    store.save(
        train_tagger(
            read_table(spark, tables_dir, "tagged_texts").filter("NOT held_out"),
            word_lists,
        ),
        ["final"],
    )
    with_nouns = NounTagger.load(store.read(), word_lists).extract_nouns(
        clean_text(read_bodies(spark, tables_dir), word_lists)
    )
    return join_keywords(with_nouns.select("seq", "nouns"), count_as="noun_count")


def fit_word_weights(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save an interpretable lexicon of per-word odds ratios for positive sentiment."""
    weights = word_weights.fit_word_weights(_read_current_examples(spark, tables_dir))
    return write_version(weights, output or new_scratch_path(spark, "word_weights"))


def subreddit_adjusted_keyword_sentiment(
    spark: SparkSession, tables_dir: str
) -> DataFrame:
    """Estimate each keyword's sentiment, controlling for subreddit effects."""
    return adjusted_sentiment(
        comment_keywords(
            read_table(spark, tables_dir, "processed_comments"), "subreddit"
        )
    )


def _processed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ensure_min_partitions(read_table(spark, tables_dir, "processed_comments"))


def _read_network_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repartition_evenly(read_table(spark, tables_dir, "processed_comments"))


def _vocabulary(spark: SparkSession, tables_dir: str) -> wordpiece.Vocabulary:
    return wordpiece.Vocabulary(read_table(spark, tables_dir, "subword_vocab"))


def _read_current_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    processed_log = read_table(spark, tables_dir, "processed_comments")
    return scoring.labelled_examples(
        get_latest_versions(processed_log, "created_utc", "cleaned", "sentiment")
    )
