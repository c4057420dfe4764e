"""Streaming enrichment from the raw topic to the processed topic."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from keymood.operators.decoding import decode_processed_messages, decode_raw_messages
from keymood.operators.encoding import processed_messages
from keymood.operators.enrichment import Keywords, enrich_comments
from keymood.operators.keyed import latest_per_key
from keymood.operators.word_lists import WordLists
from keymood.session import ensure_min_partitions
from keymood.sources.topics import Topic
from keymood.streaming.runner import Run, run_with_retries


def start_enrichment(
    source: Topic,
    sink: Topic,
    word_lists: WordLists,
    run: Run,
    keywords: Keywords = "nouns",
) -> StreamingQuery:
    """Clean, label and extract keywords from each raw message, and publish it as an upsert by id."""

    def enrich_batch(messages: DataFrame, batch_id: int) -> None:
        processed = enrich_comments(
            decode_raw_messages(ensure_min_partitions(messages)),
            word_lists,
            keywords=keywords,
        )
        sink.publish(processed_messages(processed), batch_id)

    return run.for_each_batch(source.follow(), enrich_batch, sink)


def run_enrichment(
    source: Topic,
    sink: Topic,
    word_lists: WordLists,
    run: Run,
    max_retries: int = 3,
    delay: float = 30,
    keywords: Keywords = "nouns",
) -> None:
    """Run the enrichment stream, restarting it `delay` seconds after a failure, up to `max_retries` times."""
    run_with_retries(
        lambda: start_enrichment(source, sink, word_lists, run, keywords),
        max_retries,
        delay,
    )


def read_processed_table(topic: Topic) -> DataFrame:
    """Read the latest record for each id from the processed topic. Superseded values are not parsed."""
    return decode_processed_messages(
        latest_per_key(topic.read().select("key", "seq", "value"), ["key"], ["seq"])
    )
