"""Test that streaming jobs recover from a failure at any write without data loss or duplicates."""

import json
import math
import os
import time
from datetime import UTC, datetime
from itertools import groupby

import pytest
from pyspark.errors import StreamingQueryException

from keymood.operators.decoding import (
    decode_processed_messages,
    decode_published_snapshots,
)
from keymood.operators.encoding import processed_messages
from keymood.plans.counters import drain_topic_backlog
from keymood.schemas import TABLES
from keymood.sources.stored import BatchTable
from keymood.sources.topics import FileTopic, TopicSettings
from keymood.streaming import counters
from keymood.streaming.enrich import read_processed_table, run_enrichment
from keymood.streaming.ingest import DumpLoader, DumpPublisher
from keymood.streaming.live import LivePipeline
from keymood.streaming.monitoring import PredictionLoss
from keymood.streaming.runner import Run, split_by_range, run_with_retries
from keymood.streaming.serving import ServingTable
from tests import brute_force
from tests.support import (
    assert_rows_equal,
    failing_once,
    make_processed_log,
    to_row_tuples,
    table,
)


@pytest.fixture
def run(folder):
    return Run(f"{folder}/checkpoint")


@pytest.fixture
def log(spark, folder):
    return BatchTable(spark, f"{folder}/log", TABLES["processed_comments"])


def run_interrupted_stream(start_query, after_write=1):
    """Inject a failure after the given write, then restart the query so it replays that batch."""
    with failing_once(BatchTable, "write_once", after_write, after=True), pytest.raises(
        StreamingQueryException
    ):
        start_query().awaitTermination()
    start_query().awaitTermination()


def feed(job, log, run, batches, after_write=1):
    """Run a job once per batch of processed rows, injecting a failure into the second run."""
    for batch_id, rows in enumerate(batches):
        log.append(make_processed_log(log.spark, rows), batch_id)
        if batch_id == 1:
            run_interrupted_stream(lambda: job.start(log.follow(), run), after_write)
        else:
            job.start(log.follow(), run).awaitTermination()
    return job.table.read()


def write_dump(folder, filename, *comments, days_old=0):
    """Write an NDJSON dump file atomically. String comments are written verbatim."""
    folder.mkdir(exist_ok=True)
    (folder / ".partial").write_text(
        "".join(f"{c if isinstance(c, str) else json.dumps(c)}\n" for c in comments)
    )
    os.utime(folder / ".partial", (time.time(), time.time() - days_old * 86400))
    (folder / ".partial").rename(folder / filename)


def test_split_by_range_covers_all_rows_in_order(spark):
    splits = split_by_range(
        spark.range(-5, 95).selectExpr("id + 4611686018427387904 AS seq"), "seq", 4
    )
    assert [
        row.seq - 2**62 for split_df in splits for row in split_df.collect()
    ] == list(range(-5, 95))


def test_keyword_totals_preserve_state_on_batch_replay(spark, log, run, folder):
    batches = [
        [{"seq": n, "nouns": "tea", "created_utc": 9 - n, "sentiment": n / 2}]
        for n in range(3)
    ]
    assert_rows_equal(
        feed(counters.KeywordTotals(spark, folder), log, run, batches),
        [("tea", 2, 3, 66.67, 2, 9)],
    )


def test_new_checkpoint_cannot_reuse_existing_output(spark, log, run, folder):
    job = counters.KeywordTotals(spark, folder)
    feed(job, log, run, [[{"nouns": "tea"}]])
    with pytest.raises(ValueError, match="earlier run"):
        job.start(log.follow(), Run(f"{folder}/another_checkpoint"))


def test_late_rows_update_sliding_windows(spark, log, run, folder):
    batches = [
        [{"nouns": "tea", "created_utc": event_time}]
        for event_time in (3600, 10**6, 3599)
    ]
    windows_df = feed(
        counters.SlidingSentiment(spark, folder), log, run, batches
    ).filter("window_start < 10000")
    assert_rows_equal(
        windows_df.select("window_start", "total"),
        [(0, 1), (900, 2), (1800, 2), (2700, 2), (3600, 1)],
    )


@pytest.mark.parametrize("after_write", [1, 2])
def test_changelog_publishes_snapshots_exactly_once(
    spark, log, run, folder, after_write
):
    sink = FileTopic(spark, f"{folder}/snapshots")
    start_time = int(time.time())
    batches = [
        [{"seq": 1, "nouns": "tea", "sentiment": 0.9}],
        [{"seq": 2, "nouns": "tea, Tea", "sentiment": 0.1}],
    ]
    totals_df = feed(
        counters.KeywordChangelog(sink, folder, clock="wall"),
        log,
        run,
        batches,
        after_write,
    )
    assert_rows_equal(totals_df, [("tea", 1, 3)])
    snapshots_df = (
        decode_published_snapshots(sink.read())
        .filter(f"snapshot_time >= {start_time}")
        .drop("snapshot_time")
    )
    assert_rows_equal(
        snapshots_df,
        [
            (1, 0, "tea", 1, 1, 100.0),
            (2, 0, "tea", 1, 2, 50.0),
            (2, 1, "tea", 1, 3, 33.33),
        ],
    )


@pytest.mark.parametrize("after_write", [1, 2])
def test_comment_update_retracts_previous_mentions(
    spark, log, run, folder, after_write
):
    initial_rows = [
        {"id": "a", "seq": 1, "nouns": "tea, cup"},
        {"id": "b", "seq": 2, "nouns": "jam"},
        {"id": "c", "seq": 9},
    ]
    update_rows = [
        {"id": "a", "seq": 3, "nouns": "tea, tea", "sentiment": 0.0},
        {"id": "b", "seq": 4, "nouns": "jam", "cleaned": ""},
        {"id": "c", "seq": 5, "nouns": "outdated"},
    ]
    totals_df = feed(
        counters.RevisedKeywordTotals(spark, folder),
        log,
        run,
        [initial_rows, update_rows],
        after_write,
    )
    assert_rows_equal(totals_df, [("tea", 0, 2, 0.0)])


def test_late_row_merges_two_sessions(spark, log, run, folder):
    batch_timestamps = [100, 7300, 10901], [3700, 0], [7000, 2**63 - 1]
    batches = [
        [{"nouns": "tea", "created_utc": ts} for ts in timestamps]
        for timestamps in batch_timestamps
    ]
    sessions_df = feed(counters.KeywordSessions(spark, folder), log, run, batches)
    assert_rows_equal(
        sessions_df,
        [
            ("tea", 0, 7300, 5, 5),
            ("tea", 10901, 10901, 1, 1),
            ("tea", 2**63 - 1, 2**63 - 1, 1, 1),
        ],
    )


@pytest.mark.parametrize("after_write", [1, 3])
def test_pending_predictions_join_late_labels_after_restart(
    spark, log, run, folder, after_write
):
    predictions = BatchTable(spark, f"{folder}/in", TABLES["prediction_log"])
    monitor = PredictionLoss(spark, folder)

    def make_predictions_df(*id_pairs):
        rows = [
            (pred_id, comment_id, 7, 0.5, None, datetime.fromtimestamp(60, UTC))
            for pred_id, comment_id in id_pairs
        ]
        return table(spark, TABLES["prediction_log"], rows)

    def start_query():
        return monitor.start(predictions.follow(), log.follow(), run)

    predictions.append(make_predictions_df((1, "late"), (2, "early")), 0)
    log.append(
        make_processed_log(spark, [{"id": "early"}, {"id": "late", "sentiment": None}]),
        0,
    )
    start_query().awaitTermination()
    predictions.append(make_predictions_df((2, "early"), (3, "early"), (4, "never")), 1)
    log.append(
        make_processed_log(
            spark, [{"id": "late", "seq": 5}, {"id": "early", "seq": 6}]
        ),
        1,
    )
    run_interrupted_stream(start_query, after_write)
    assert_rows_equal(monitor.table.read(), [(7, 0, 3, 0.6931471805599453)])


def test_max_lateness_closes_expired_windows(spark, log, run, folder):
    job = counters.SlidingSentiment(spark, folder, max_lateness=60)
    for batch_id, event_time in enumerate((10**6, 10**6 - 60, 5)):
        log.append(
            make_processed_log(spark, [{"nouns": "tea", "created_utc": event_time}]),
            batch_id,
        )
        job.start(log.follow(), run).awaitTermination()
    assert_rows_equal(
        job.table.read().select("window_start", "total"),
        [(start, 2) for start in range(997_200, 10**6, 900)],
    )


def test_backlog_is_read_in_order_in_bounded_batches(spark, run, folder):
    def make_topic(**settings):
        return FileTopic(
            spark, f"{folder}/processed", TopicSettings(messages_per_file=3, **settings)
        )

    rows = [{"seq": seq, "nouns": "tea", "sentiment": seq % 3 / 2} for seq in range(30)]
    for i in range(5):
        make_topic().publish(
            processed_messages(
                make_processed_log(spark, rows[6 * i : 6 * i + 6]).repartition(2)
            ),
            i,
        )
    sink = FileTopic(spark, f"{folder}/snapshots")
    backlog_df = decode_processed_messages(make_topic(max_per_trigger=10).follow())
    query = counters.KeywordChangelog(sink, folder).start(backlog_df, run)
    query.awaitTermination()
    assert [
        progress.numInputRows
        for progress in query.recentProgress
        if progress.numInputRows
    ] == [9, 9, 9, 3]
    expected = brute_force.running_counts(
        [(row["seq"], row["nouns"], row["sentiment"]) for row in rows]
    )
    assert_rows_equal(
        decode_published_snapshots(sink.read()).drop("snapshot_time"), expected
    )


def test_drain_topic_backlog_accounts_for_all_messages_after_restart(
    spark, odd_tables, tmp_path
):
    settings = TopicSettings(writing={"compression": "gzip"})
    with failing_once(BatchTable, "write_once", 6, after=True), pytest.raises(
        StreamingQueryException
    ):
        drain_topic_backlog(spark, odd_tables, str(tmp_path), settings)
    audit_rows = sorted(
        drain_topic_backlog(spark, odd_tables, str(tmp_path), settings).collect()
    )
    log_rows = brute_force.read_rows(odd_tables, "processed_comments")
    mention_counts = (
        len(brute_force.keywords(row["nouns"])) if brute_force.is_example(row) else 0
        for row in log_rows
    )
    assert [row[:3] for row in audit_rows] == sorted(
        (row["seq"], row["id"], n) for row, n in zip(log_rows, mention_counts)
    )
    assert any(tmp_path.glob("processed/*/*.gz.parquet"))

    backlog_size, total_mentions = len(log_rows), 0
    for batch_number, (batch_metrics, messages) in enumerate(
        groupby(audit_rows, lambda row: row[3:]), 1
    ):
        counts = [message.mentions for message in messages]
        backlog_size = backlog_size - len(counts)
        total_mentions = total_mentions + sum(counts)
        assert batch_metrics == (batch_number, backlog_size, total_mentions) and len(
            counts
        ) <= math.ceil(len(log_rows) / 5)
    totals_df = counters.BacklogCounter(
        FileTopic(spark, f"{tmp_path}/processed"), str(tmp_path)
    ).table.read()
    assert (
        backlog_size == 0
        and sum(row.total for row in totals_df.collect()) == total_mentions
    )


def test_enrichment_retries_and_upserts_by_id(spark, lists, run, folder):
    raw_topic = FileTopic(spark, f"{folder}/raw")
    processed_topic = FileTopic(spark, f"{folder}/processed")
    payloads = [
        json.dumps({"id": "a", "body": body, "flair": 1})
        for body in ("Tea", "The pizza", "[deleted]")
    ]
    raw_topic.publish(table(spark, "seq BIGINT, value STRING", enumerate(payloads)), 0)
    with failing_once(BatchTable, "write_once", after=True):
        run_enrichment(raw_topic, processed_topic, lists, run, delay=0)
    assert_rows_equal(
        processed_topic.read().select("seq", "key"),
        [(0, '{"id":"a"}'), (1, '{"id":"a"}')],
    )
    assert_rows_equal(
        read_processed_table(processed_topic),
        [(1, "a", None, None, None, None, None, "pizza", 0.5, "pizza")],
    )


def test_run_with_retries_raises_after_max_retries(log, run):
    attempts = []

    def fail_batch(_, batch_id):
        attempts.append(batch_id)
        raise OSError("still broken")

    log.append(make_processed_log(log.spark, [{}]), 0)
    with pytest.raises(StreamingQueryException):
        run_with_retries(lambda: run.for_each_batch(log.follow(), fail_batch), delay=0)
    assert attempts == [0, 0, 0, 0]


def test_serving_table_records_malformed_messages_and_orders_by_position(
    spark, run, folder
):
    topic = FileTopic(spark, f"{folder}/snapshots")
    job = ServingTable(spark, folder)
    messages = [
        (1, 1, '{"keyword": "Café", "total": 2}'),
        (1, 0, '{"keyword": "cafe", "total": 9}'),
        (2, 0, "{oops"),
    ]
    topic.publish(table(spark, "seq BIGINT, pos INT, value STRING", messages), 0)
    for query in job.start(topic, run):
        query.awaitTermination()
    assert_rows_equal(
        job.table.read().select("canonical", "keyword", "total", "updates"),
        [("cafe", "Café", 2, 2)],
    )
    assert_rows_equal(job.skipped.read(), [(2, "bad_json", "{oops")])


def test_dump_lines_are_published_once_in_order_regardless_of_file_age(
    spark, run, tmp_path
):
    dump_dir = tmp_path / "dumps"
    raw_topic = FileTopic(spark, f"{tmp_path}/raw")
    publisher = DumpPublisher(raw_topic, str(tmp_path))
    write_dump(
        dump_dir,
        "1.ndjson",
        {"id": "b", "created_utc": 5},
        "",
        {"id": "z", "created_utc": 4},
    )
    write_dump(dump_dir, "2.ndjson", {"id": "a", "created_utc": "5"})
    run_interrupted_stream(lambda: publisher.start(str(dump_dir), run))
    write_dump(
        dump_dir, "3.ndjson", {"id": "next", "created_utc": 1}, {"id": 3}, days_old=30
    )
    publisher.start(str(dump_dir), run).awaitTermination()
    assert to_row_tuples(raw_topic.read().orderBy("seq").select("key")) == [
        ("z",),
        ("a",),
        ("b",),
        ("next",),
    ]
    assert_rows_equal(
        publisher.quarantine.read(),
        [("1.ndjson", "blank", ""), ("3.ndjson", "bad_id", '{"id": 3}')],
    )
    assert_rows_equal(publisher.rates.read().drop("utc_time"), [(1, 1), (4, 1), (5, 2)])


def test_loader_ingests_only_new_files_after_restart_regardless_of_file_age(
    spark, run, tmp_path
):
    dump_dir = tmp_path / "dumps"
    loader = DumpLoader(spark, str(tmp_path))
    write_dump(
        dump_dir,
        "1.ndjson",
        {"id": "a", "created_utc": 5},
        {"id": "a", "created_utc": 7},
        "[]",
    )
    run_interrupted_stream(lambda: loader.start(str(dump_dir), run), after_write=2)
    write_dump(dump_dir, "2.ndjson", " ", days_old=30)
    loader.start(str(dump_dir), run).awaitTermination()
    assert_rows_equal(
        loader.ledger(),
        [("1.ndjson", 3, 2, 1, 5, 7), ("2.ndjson", 1, 0, 1, None, None)],
    )
    assert (loader.comments.read().count(), loader.quarantine.read().count()) == (2, 2)


def test_live_pipeline_serves_new_dumps_and_resumes_after_restart(
    spark, lists, tmp_path
):
    dump_dir = tmp_path / "dumps"
    request_df = table(
        spark, TABLES["lookup_requests"], [(1, None, "TEA", 5, datetime.now(UTC))]
    )

    def ingest_and_query(pipeline, name, days_old=0):
        write_dump(
            dump_dir,
            name,
            {"id": name, "created_utc": 1, "body": "Good tea, more tea"},
            days_old=days_old,
        )
        pipeline.catch_up()
        return to_row_tuples(
            pipeline.answer(request_df).select("status", "num_samples_total")
        )

    dump_dir.mkdir()
    with LivePipeline(
        spark, str(dump_dir), lists, f"{tmp_path}/live", "100 milliseconds"
    ) as pipeline:
        assert ingest_and_query(pipeline, "a") == [("ok", 2)]
        assert ingest_and_query(pipeline, "b") == [("ok", 4)]
    with LivePipeline(
        spark, str(dump_dir), lists, f"{tmp_path}/live", "100 milliseconds"
    ) as pipeline:
        assert ingest_and_query(pipeline, "c", days_old=30) == [("ok", 6)]
    assert not spark.streams.active
