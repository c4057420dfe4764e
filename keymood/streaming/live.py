"""End-to-end streaming pipeline, from dump file ingestion to serving keyword lookups."""

import time
from contextlib import ExitStack
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from keymood.models.linear import LinearClassifier
from keymood.models.scoring import SentimentModel, labelled_examples, model_mentions
from keymood.models.versions import load_weights
from keymood.operators.decoding import decode_processed_messages
from keymood.operators.word_lists import WordLists
from keymood.sources.topics import FileTopic, TopicSettings
from keymood.streaming.counters import KeywordChangelog
from keymood.streaming.enrich import start_enrichment
from keymood.streaming.ingest import DumpPublisher
from keymood.streaming.runner import Run, await_queries
from keymood.streaming.serving import ServingTable
from keymood.streaming.training import StreamTrainer


class LivePipeline:
    """Runs ingestion, enrichment, training, scoring and serving concurrently, connected by topics under `output`.

    Use it as a context manager. Snapshot timestamps and freshness checks use wall-clock time. Scoring
    uses `model` if one is given. Otherwise `catch_up` or `run_forever` starts scoring once the trainer has
    saved a model version, and each micro-batch is scored with the latest version.
    """

    def __init__(
        self,
        spark: SparkSession,
        dumps: str,
        word_lists: WordLists,
        output: str,
        interval: str = "5 seconds",
        model: SentimentModel | None = None,
        topic_settings: TopicSettings = TopicSettings(),
    ):
        self._dumps = dumps
        self._lists = word_lists
        self._output = output
        self._model = model
        self._run = Run(f"{output}/checkpoints", interval)
        self._raw, self._processed, self._snapshots = (
            FileTopic(spark, f"{output}/topics/{name}", topic_settings)
            for name in ("raw", "processed", "snapshots")
        )
        self.trainer = StreamTrainer(spark, f"{output}/model", save_every=None)
        self.serving = ServingTable(spark, f"{output}/serving")
        self._trained: LinearClassifier | None = None
        self._feeding: list[StreamingQuery] = []
        self._counting: list[StreamingQuery] = []

    def __enter__(self) -> Self:
        with ExitStack() as cleanup_on_error:
            cleanup_on_error.push(self)
            self._start_feeding()
            self._start_counting_when_ready()
            cleanup_on_error.pop_all()
        return self

    def __exit__(self, *_: object) -> None:
        for query in self._feeding + self._counting:
            query.stop()

    def catch_up(self) -> None:
        """Block until all currently available dumps have reached the serving table. Raises if a query has failed."""
        _drain(self._feeding)
        self._start_counting_when_ready()
        _drain(self._counting)

    def run_forever(self) -> None:
        """Run the pipeline until a query fails."""
        while not self._counting and all(query.isActive for query in self._feeding):
            time.sleep(1)
            self._start_counting_when_ready()
        await_queries(*self._feeding, *self._counting)

    def answer(self, requests: DataFrame) -> DataFrame:
        return self.serving.answer(requests)

    def _processed_stream(self) -> DataFrame:
        return decode_processed_messages(self._processed.follow())

    def _mentions(self, processed: DataFrame) -> DataFrame:
        if self._model is not None:
            return model_mentions(processed, self._model)
        if self._trained is not None:
            self._trained.release()
        self._trained = LinearClassifier(
            load_weights(self.trainer.store.read(), ["latest"])
        )
        return model_mentions(processed, self._trained)

    def _start_feeding(self) -> None:
        publisher = DumpPublisher(self._raw, f"{self._output}/ingest")
        self._feeding.append(publisher.start(self._dumps, self._run.part("ingest")))
        self._feeding.append(
            start_enrichment(
                self._raw, self._processed, self._lists, self._run.part("enrich")
            )
        )
        self._feeding.append(
            self.trainer.start(
                labelled_examples(self._processed_stream()), self._run.part("train")
            )
        )

    def _start_counting_when_ready(self) -> None:
        if self._counting or (self._model is None and self.trainer.store.is_empty()):
            return
        changelog = KeywordChangelog(
            self._snapshots, f"{self._output}/scoring", "wall", self._mentions
        )
        self._counting.append(
            changelog.start(self._processed_stream(), self._run.part("score"))
        )
        self._counting.extend(
            self.serving.start(self._snapshots, self._run.part("serve"))
        )


def _drain(queries: list[StreamingQuery]) -> None:
    for query in queries:
        # The first call can return early if a source poll started just before the data arrived.
        query.processAllAvailable()
        query.processAllAvailable()
