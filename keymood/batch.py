"""Batch entry points for user-supplied comments, word lists and models."""

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keymood.models.scoring import SentimentModel, model_mentions
from keymood.operators.decoding import decode_processed_messages
from keymood.operators.enrichment import enrich_comments
from keymood.operators.lookups import lookup_keywords
from keymood.operators.mentions import keyword_mentions, keyword_sentiment
from keymood.operators.serving import build_serving_table
from keymood.operators.word_lists import WordLists
from keymood.session import repartition_evenly
from keymood.sources.stored import write_version
from keymood.sources.topics import FileTopic
from keymood.streaming.enrich import run_enrichment
from keymood.streaming.ingest import DumpPublisher
from keymood.streaming.runner import Run


def count_keyword_sentiment(
    comments: DataFrame, word_lists: WordLists, output_dir: str
) -> DataFrame:
    """Label each `body` with the lexicon and write the share of positive mentions per keyword."""
    return write_version(
        keyword_sentiment(keyword_mentions(enrich_comments(comments, word_lists))),
        output_dir,
    )


def run_batch_pipeline(
    dumps_dir: str,
    word_lists: WordLists,
    model: SentimentModel,
    requests: DataFrame,
    output_dir: str,
) -> DataFrame:
    """Run every stage once on a directory of NDJSON dumps and return the lookup results.

    Writes the quarantined lines, raw and processed topics, serving table and lookup results to
    `output_dir`. Rerunning with the same directory skips published data and returns the same results.
    """
    raw_topic, processed_topic = (
        FileTopic(requests.sparkSession, f"{output_dir}/{name}")
        for name in ("raw", "processed")
    )
    run = Run(f"{output_dir}/checkpoints")
    DumpPublisher(raw_topic, output_dir).start(
        dumps_dir, run.part("ingest")
    ).awaitTermination()
    run_enrichment(raw_topic, processed_topic, word_lists, run.part("enrich"))

    now = F.timestamp_seconds(F.lit(int(time.time())))
    mentions_df = model_mentions(
        decode_processed_messages(repartition_evenly(processed_topic.read())), model
    )
    serving_df = write_version(
        build_serving_table(mentions_df, now), f"{output_dir}/served"
    )
    return write_version(
        lookup_keywords(serving_df, requests, now), f"{output_dir}/answers"
    )
