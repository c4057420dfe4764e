import json
from datetime import UTC, date, datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from keymood import session
from keymood.operators.decoding import decode_comment_lines
from keymood.plans import ingest
from keymood.sources import dumps, topics
from keymood.sources.incremental import DailyKeywordTotals, ProcessedTable
from keymood.sources.stored import (
    BatchTable,
    KeyedTable,
    current_version_path,
    write_version,
)
from tests.support import (
    assert_rows_equal,
    collect_plan_row_counts,
    failing_once,
    make_processed_log,
    table,
)

KEY_AMOUNT_SCHEMA = "key STRING, amount INT"
SECONDS_PER_DAY = 86400


def test_append_is_idempotent_per_batch_id(spark, folder):
    batch_table = BatchTable(spark, folder, KEY_AMOUNT_SCHEMA)
    assert_rows_equal(batch_table.read(), [])
    for batch_id, amount in [(0, 1), (0, 2), (10, 3)]:
        batch_table.append(table(spark, KEY_AMOUNT_SCHEMA, [("a", amount)]), batch_id)
    assert_rows_equal(batch_table.read(), [("a", 1), ("a", 3)])


def test_upserts_and_deletes_survive_compaction(spark, folder):
    keyed_table = KeyedTable(spark, folder, KEY_AMOUNT_SCHEMA, ["key"], compact_every=2)
    changes = [
        [("a", 1, False), ("b", 1, False)],
        [("a", None, False), ("b", 0, True)],
        [("b", 3, False)],
    ]
    for batch_id, rows in enumerate(changes):
        keyed_table.upsert(
            table(spark, f"{KEY_AMOUNT_SCHEMA}, deleted BOOLEAN", rows), batch_id
        )
    assert_rows_equal(keyed_table.read(before=1), [("a", 1), ("b", 1)])
    assert_rows_equal(keyed_table.read(before=2), [("a", None)])
    assert_rows_equal(keyed_table.read(), [("a", None), ("b", 3)])
    assert_rows_equal(
        keyed_table.read(matching=table(spark, "key STRING", [("b",), ("b",), ("c",)])),
        [("b", 3)],
    )


def test_keyed_table_deletes_own_superseded_dirs_and_lists_those_from_previous_runs(
    spark, tmp_path
):
    previous_table, current_table = (
        KeyedTable(spark, str(tmp_path), KEY_AMOUNT_SCHEMA, ["key"], compact_every=2)
        for _ in range(2)
    )
    for batch_id in range(6):
        changes_df = table(
            spark,
            f"{KEY_AMOUNT_SCHEMA}, deleted BOOLEAN",
            [("a", batch_id, False), (f"k{batch_id % 4}", batch_id, batch_id == 4)],
        )
        (current_table if batch_id else previous_table).upsert(changes_df, batch_id)
    assert_rows_equal(current_table.read(), [("a", 5), ("k1", 5), ("k2", 2), ("k3", 3)])
    remaining_dirs = {str(path.relative_to(tmp_path)) for path in tmp_path.glob("*/*")}
    assert remaining_dirs == {
        "changes/batch=0",
        "changes/batch=4",
        "changes/batch=5",
        "merged/batch=3",
        "merged/batch=5",
    }
    assert current_table.superseded() == [f"{tmp_path}/changes/batch=0"]


def test_key_lookup_scan_stays_bounded_when_history_grows_tenfold(spark, folder):
    def make_keys(*range_args):
        return spark.range(*range_args).selectExpr("lpad(string(id), 9, '0') AS key")

    def count_scanned_rows(num_keys):
        keyed_table = KeyedTable(
            spark, f"{folder}/{num_keys}", "key STRING", ["key"], compact_every=2
        )
        for batch_id in range(3):
            keyed_table.upsert(make_keys(batch_id, num_keys, 3), batch_id)
        scattered_df = make_keys(0, num_keys, num_keys // 4)
        recent_df = make_keys(num_keys - 3000, num_keys)
        assert_rows_equal(
            keyed_table.read(matching=scattered_df.union(recent_df)),
            scattered_df.union(recent_df).collect(),
        )
        plans = (
            collect_plan_row_counts(keyed_table.read(matching=keys_df))
            for keys_df in (scattered_df, recent_df)
        )
        return [
            sum(row_count for node, row_count in plan if node.startswith("FileScan"))
            for plan in plans
        ]

    for small_scan_rows, large_scan_rows in zip(
        count_scanned_rows(100_000), count_scanned_rows(1_000_000)
    ):
        assert 0 < large_scan_rows < 1.5 * small_scan_rows


def test_replace_materialized_deletes_temp_files_and_preserves_source_tables(
    spark, folder
):
    spark.range(3).write.parquet(f"{folder}/given")
    source_df = spark.read.parquet(f"{folder}/given")
    materialized_df = session.replace_materialized(source_df, source_df)
    files = [
        Path(file.removeprefix("file://")) for file in materialized_df.inputFiles()
    ]
    assert all(file.exists() for file in files)
    assert (
        session.replace_materialized(materialized_df, materialized_df).count()
        == source_df.count()
        == 3
    )
    assert not any(file.exists() for file in files)


def test_decoding_raises_on_missing_config_instead_of_modifying_session(spark):
    with pytest.raises(ValueError, match="prepare_for_json"):
        decode_comment_lines(spark.newSession().sql("SELECT '' AS line"))


def test_failed_write_keeps_previous_version_current(spark, folder):
    write_version(spark.range(3), folder)
    with pytest.raises(PySparkException, match="halfway"):
        write_version(
            spark.range(100).selectExpr(
                "IF(id = 99, raise_error('halfway'), id) AS id"
            ),
            folder,
        )
    assert spark.read.parquet(current_version_path(spark, folder)).count() == 3
    assert write_version(spark.range(5), folder).count() == 5


def test_time_slices_are_sorted_on_disk_and_replaced_on_rerun(
    spark, small_tables, folder
):
    first_count, rerun_count = (
        ingest.backfill_time_slices(spark, small_tables, folder).count()
        for _ in range(2)
    )
    files = sorted(
        Path(current_version_path(spark, folder)).glob("slice_start=*/*.parquet")
    )
    positions = [
        position
        for file in files
        for position in pq.read_table(file)["replay_position"].to_pylist()
    ]
    assert first_count == rerun_count and positions == list(range(1, first_count + 1))


def test_repeated_merge_preserves_record_values(spark, folder):
    processed_table = ProcessedTable(spark, folder)
    processed_table.merge(
        make_processed_log(
            spark, [{"id": "a", "nouns": "old", "seq": 9}, {"id": "b", "nouns": "old"}]
        )
    )
    changes_df = make_processed_log(
        spark,
        [{"id": "a", "nouns": "superseded"}, {"id": "a"}, {"id": "c", "nouns": "new"}],
    )
    for expected_action in ("inserted", "updated"):
        processed_table.merge(changes_df)
        expected = [
            ("a", None, "updated"),
            ("b", "old", "kept"),
            ("c", "new", expected_action),
        ]
        assert_rows_equal(
            processed_table.read().select("id", "nouns", "merge_action"), expected
        )


def test_daily_loads_apply_exactly_once_out_of_order_and_after_failure(spark, folder):
    def make_daily_load(*days):
        return make_processed_log(
            spark,
            [
                {"created_utc": day * SECONDS_PER_DAY, "nouns": "tea, tea"}
                for day in days
            ],
        )

    totals = DailyKeywordTotals(spark, folder)
    totals.merge(make_daily_load(2))
    with failing_once(KeyedTable, "upsert"), pytest.raises(OSError):
        totals.merge(make_daily_load(0))
    totals.merge(make_daily_load(0, 1, 2))
    assert_rows_equal(
        totals.read(), [("tea", 6, 6, 100.0, date(1970, 1, 1), date(1970, 1, 3), 3)]
    )
    assert totals.applied_days().count() == 3


def test_uncompressed_ndjson_is_read_in_strict_mode_by_default(spark, tmp_path):
    line = json.dumps(
        {"id": "a", "created_utc": "5", "body": "café\u2028"}, ensure_ascii=False
    )
    (tmp_path / "day 1+2.ndjson").write_bytes(f"{line}\r\n\n{line}".encode())
    assert {
        row.file_name for row in dumps.read_dump_lines(spark, str(tmp_path)).collect()
    } == {"day 1+2.ndjson"}
    assert_rows_equal(
        dumps.read_ndjson(spark, str(tmp_path), strict=False).select("body"),
        [("café\u2028",)] * 2,
    )
    with pytest.raises(PySparkException, match="blank"):
        dumps.read_ndjson(spark, str(tmp_path)).collect()


def test_kafka_records_store_ordering_in_headers(spark):
    arrival_time = datetime(2024, 3, 9, tzinfo=UTC)
    records_df = topics.to_kafka_records(
        table(
            spark, "seq BIGINT, pos INT, key STRING, value STRING", [(7, 2, "k", "é")]
        )
    )
    broker_metadata_exprs = [
        "3L offset",
        "1 partition",
        f"TIMESTAMP '{arrival_time}' timestamp",
    ]
    with_and_without_headers = "explode(array(headers, NULL)) headers"
    consumed_df = records_df.selectExpr(
        "binary(key) key",
        "binary(value) value",
        *broker_metadata_exprs,
        with_and_without_headers,
    )
    expected = [
        (7, 2, "k", "é", arrival_time),
        (3 * 2**16 + 1, 0, "k", "é", arrival_time),
    ]
    assert_rows_equal(topics.from_kafka_records(consumed_df), expected)


def test_open_topic_selects_backend_by_location(spark, folder):
    assert isinstance(topics.open_topic(spark, folder), topics.FileTopic)
    kafka_topic = topics.open_topic(spark, "kafka://a:9092,b:9092/comments")
    assert kafka_topic.reader_options["kafka.bootstrap.servers"] == "a:9092,b:9092"
    assert (
        kafka_topic.reader_options["subscribe"]
        == kafka_topic.writer_options["topic"]
        == "comments"
    )
    with pytest.raises(ValueError, match="expected"):
        topics.open_topic(spark, "kafka://a:9092")


def test_batch_limit_and_options_are_passed_to_kafka_connector(spark):
    settings = topics.TopicSettings(
        32, reading={"startingOffsets": "latest"}, writing={"kafka.linger.ms": "100"}
    )
    kafka_topic = topics.open_topic(spark, "kafka://a:9092/comments", settings)
    assert (
        kafka_topic.reader_options.items()
        >= {"maxOffsetsPerTrigger": "32", "startingOffsets": "latest"}.items()
    )
    assert (
        kafka_topic.writer_options["kafka.linger.ms"] == "100"
        and "kafka.linger.ms" not in kafka_topic.reader_options
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(conf):
        spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=spark_context)

    assert (
        session.shared_folder(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.shared_folder(make_cluster_session({}))
