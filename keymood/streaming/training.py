"""Incremental training of the linear classifier on a stream of examples."""

import time
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keymood.models.linear import LINEAR_WEIGHTS_SCHEMA, with_features
from keymood.models.linear_training import ROWS_PER_STEP, Learner, learn, shard_examples
from keymood.models.versions import ModelStore, arrays_to_row, row_to_arrays
from keymood.session import cached
from keymood.sources.stored import BatchTable
from keymood.streaming.runner import Run

TARGET_LOSS = 0.55

_PROGRESS_SCHEMA = (
    "weights ARRAY<DOUBLE>, evidence ARRAY<DOUBLE>, step BIGINT, loss DOUBLE"
)


class StreamTrainer:
    """Trains on rows of `seq`, `cleaned` and `label`, and saves model versions to `store`.

    Each micro-batch is split into `shards` partitions (by default based on its size), and each shard trains on 64 rows
    per step. Every `save_every` steps, the shard models are averaged and the result is saved as latest, and also as
    best if its loss since the previous averaging is the lowest so far. If `save_every` is None, the model is saved
    after each micro-batch. With `stop_early`, training ends as soon as that loss is below `target_loss`. Training
    state is checkpointed by batch id, so replaying a micro-batch is a no-op.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        save_every: int | None = 50,
        stop_early: bool = False,
        target_loss: float = TARGET_LOSS,
        shards: int | None = None,
    ):
        self.store = ModelStore(spark, f"{output}/versions", LINEAR_WEIGHTS_SCHEMA)
        self._progress = BatchTable(spark, f"{output}/progress", _PROGRESS_SCHEMA)
        self._save_every = save_every
        self._shards = shards
        self._stop_loss = target_loss if stop_early else None
        self._last_batch, self._state = self._resume()
        self._idle_since: float | None = None

    def start(self, examples: DataFrame, run: Run) -> StreamingQuery:
        self._idle_since = time.monotonic()
        return run.for_each_batch(
            examples.select("seq", "cleaned", "label"), self._train, self._progress
        )

    def train(self, examples: DataFrame, run: Run, idle_timeout: float = 1200) -> None:
        """Train until the stream ends, is idle for `idle_timeout` seconds or stops early; then save the final model."""
        query = self.start(examples, run)
        while not query.awaitTermination(1):
            idle_since = self._idle_since
            if idle_since is not None and (
                self._is_good_enough() or time.monotonic() - idle_since >= idle_timeout
            ):
                query.stop()
        self.save_final()

    def save_final(self) -> None:
        self.store.save(self._state.as_version(), ["final"])

    def _is_good_enough(self, state: Learner | None = None) -> bool:
        loss = (state or self._state).loss
        return (
            self._stop_loss is not None and loss is not None and loss < self._stop_loss
        )

    def _resume(self) -> tuple[int, Learner]:
        last_batch_id = self._progress.next_batch() - 1
        if last_batch_id < 0:
            return last_batch_id, Learner()
        saved = row_to_arrays(self._progress.read([last_batch_id]).toArrow())
        return last_batch_id, Learner(
            saved["weights"],
            saved["evidence"],
            step=int(saved["step"]),
            loss=float(saved["loss"]),
        )

    def _train(self, examples: DataFrame, batch_id: int) -> None:
        if batch_id <= self._last_batch or self._is_good_enough():
            return
        self._idle_since = None
        # The lower 33 bits of this id are the row index within the partition.
        step = F.expr(f"(monotonically_increasing_id() % {2**33}) DIV {ROWS_PER_STEP}")
        with cached(examples), cached(
            shard_examples(examples, "seq", self._shards).withColumn("step", step)
        ) as shards:
            state = self._learn_in_rounds(shards)
        if state.step > self._state.step:
            self._progress.append(
                arrays_to_row(examples.sparkSession, vars(state), _PROGRESS_SCHEMA),
                batch_id,
            )
            self._progress.retire(self._progress.batches(before=batch_id))
        self._last_batch, self._state, self._idle_since = (
            batch_id,
            state,
            time.monotonic(),
        )

    def _learn_in_rounds(self, shards: DataFrame) -> Learner:
        """Train on a micro-batch in rounds ending at each save step, until it is consumed or training stops early."""
        state, start_step = self._state, self._state.step
        end_step = start_step + (shards.agg(F.max("step") + 1).first()[0] or 0)
        while state.step < end_step and not self._is_good_enough(state):
            next_save_step = (
                (state.step // self._save_every + 1) * self._save_every
                if self._save_every
                else end_step
            )
            examples = shards.filter(
                F.col("step").between(
                    state.step - start_step, next_save_step - start_step - 1
                )
            )
            state = replace(
                learn([state], with_features(examples))[0],
                step=min(next_save_step, end_step),
            )
            if self._is_good_enough(state):
                self.store.save(state.as_version(), ["best", "latest"])
            elif state.step == next_save_step:
                self.store.save_progress(state.as_version())
        return state
