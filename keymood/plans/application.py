"""Jobs that run several stages of the application end to end."""

from pyspark.sql import DataFrame, SparkSession

from keymood.batch import run_batch_pipeline
from keymood.models import linear, linear_training, scoring
from keymood.models.versions import ModelStore
from keymood.operators.decoding import decode_published_snapshots
from keymood.plans.enrichment import enrich_comments
from keymood.plans.inputs import replay_processed_log, restore_dumps
from keymood.session import repartition_evenly, new_scratch_path, prepare_for_json
from keymood.sources.stored import write_version
from keymood.sources.tables import read_table, read_word_lists
from keymood.sources.topics import FileTopic
from keymood.streaming.counters import KeywordChangelog
from keymood.streaming.live import LivePipeline


def stream_score_and_count(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Score the processed stream with the saved network, publishing a keyword's counts after every mention."""
    output = output or new_scratch_path(spark, "scoring_stream")
    snapshot_topic = FileTopic(spark, f"{output}/snapshots")
    network = scoring.read_network(spark, tables_dir)
    job = KeywordChangelog(
        snapshot_topic,
        output,
        "wall",
        lambda batch: scoring.model_mentions(repartition_evenly(batch), network),
    )
    replay_processed_log(spark, tables_dir, output, job.start)
    return decode_published_snapshots(snapshot_topic.read()).drop("snapshot_time")


def dump_to_keyword_lookups(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Run the full batch pipeline: dump ingestion, raw and processed topics, scoring, serving counts and lookups."""
    prepare_for_json(spark)
    output = output or new_scratch_path(spark, "application")
    word_lists = read_word_lists(spark, tables_dir)
    network = scoring.read_network(spark, tables_dir)
    requests = read_table(spark, tables_dir, "lookup_requests")
    return run_batch_pipeline(
        restore_dumps(spark, tables_dir, output), word_lists, network, requests, output
    )


def retrain_and_recount_keywords(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Label the raw comments with the lexicon, train a model on those labels, and recount keywords with it."""
    output = output or new_scratch_path(spark, "retraining")
    processed = write_version(enrich_comments(spark, tables_dir), f"{output}/processed")
    store = ModelStore(spark, f"{output}/model", linear.LINEAR_WEIGHTS_SCHEMA)
    store.save(
        linear_training.train_classifier(scoring.labelled_examples(processed)),
        ["final"],
    )
    totals = scoring.recount_keywords(
        processed, linear.LinearClassifier.load(store.read())
    )
    return write_version(totals, f"{output}/totals")


def live_end_to_end_streams(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Run all stages as long-running streams until they catch up, then serve lookups using wall-clock time."""
    prepare_for_json(spark)
    output = output or new_scratch_path(spark, "live")
    dumps_dir = restore_dumps(spark, tables_dir, output)
    word_lists = read_word_lists(spark, tables_dir)
    with LivePipeline(
        spark, dumps_dir, word_lists, output, interval="100 milliseconds"
    ) as pipeline:
        pipeline.catch_up()
        return write_version(
            pipeline.answer(read_table(spark, tables_dir, "lookup_requests")),
            f"{output}/answers",
        )
