"""Score documents by the cross-entropy difference between a target and a background language model.

See Moore and Lewis, "Intelligent Selection of Language Model Training Data", 2010. The two n-gram models use the same
vocabulary, order and smoothing, and the background counts are scaled to the size of the target.

The vocabulary and the models grow with the corpus, so they are sharded and never held by a single process. Documents
are batched into blocks. Each block's token counts are shuffled to shards, which return the globally rare tokens.
N-gram counts are aggregated the same way, and each block scores its documents against the returned totals.
Tokens and n-grams are keyed by 64-bit hashes. Each key takes one entry per block, regardless of its frequency.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keymood.llm.arrays import flatten_lists, lengths_to_offsets, run_bounds
from keymood.session import materialize

TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+|[^\p{L}\p{M}\p{N}\p{Z}\s]+"

_MAX_ORDER = 3
_START, _UNKNOWN = 1, 2
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BLOCKS_SCHEMA = (
    "doc_ids ARRAY<LONG>, in_target ARRAY<BOOLEAN>, lengths ARRAY<INT>, dictionary BINARY, places BINARY, "
    "all_tokens LONG, target_tokens LONG"
)
_TOTALS_SCHEMA = "block LONG, shard LONG, counts BINARY"
_PARTIAL_COUNTS_SCHEMA = f"{_TOTALS_SCHEMA}, keys BINARY"
_RARE_TOKENS_SCHEMA = "block LONG, shard LONG, rare ARRAY<LONG>, shard_words LONG"
_SCORES_SCHEMA = "doc_id LONG, in_target BOOLEAN, n_tokens LONG, target_loss DOUBLE, background_loss DOUBLE"


def cross_entropy_difference(
    docs: DataFrame,
    in_target: Column,
    order: int = 2,
    min_count: int = 2,
    smoothing: float = 200.0,
    tokens_per_block: int = 1_000_000,
) -> DataFrame:
    """Return `doc_id`, `in_target`, `n_tokens`, `target_loss`, `background_loss` and their difference `score` per row.

    Losses are in nats per token; a lower score means the text is closer to the target. The target model is trained on
    the rows where `in_target` is true, and the background model on all rows. Scoring is leave-one-out: a row's own
    n-grams are excluded, so target rows get no advantage. Texts without tokens have null losses and scores. If the
    target is empty, all other texts score zero.

    The vocabulary has no size limit and contains every lowercased token that occurs at least `min_count` times in
    `docs`, so a text is penalized for common words missing from the target. All other tokens map to a single unknown
    token. Unigrams use add-one smoothing, and each higher order adds `smoothing` pseudo-counts distributed according
    to the next lower order.
    """
    if not 1 <= order <= _MAX_ORDER:
        raise ValueError(f"an n-gram holds at least one and at most {_MAX_ORDER} words")
    tokens = F.regexp_extract_all(
        F.lower(F.coalesce("text", F.lit(""))), F.lit(TOKEN_PATTERN), 0
    )
    tokenized = docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce(in_target, F.lit(False)).alias("in_target"),
        F.transform(tokens, lambda token: F.xxhash64(token)).alias("tokens"),
    )
    token_blocks = tokenized.mapInArrow(
        lambda batches: _build_token_blocks(batches, tokens_per_block), _BLOCKS_SCHEMA
    )
    blocks = materialize(
        token_blocks.withColumn("block", F.monotonically_increasing_id())
    )
    corpus_stats = blocks.selectExpr(
        "sum(size(lengths))", "sum(all_tokens)", "sum(target_tokens)"
    ).first()
    num_docs, all_tokens, target_tokens = (value or 0 for value in corpus_stats)

    num_shards = max(
        docs.sparkSession.sparkContext.defaultParallelism,
        math.ceil((num_docs + all_tokens) / tokens_per_block),
    )
    rare_tokens, vocabulary_size = _find_rare_tokens(blocks, min_count, num_shards)
    model_params = _ModelParams(
        order, smoothing, vocabulary_size + 1, target_tokens, all_tokens, num_shards
    )
    grouped_blocks = blocks.join(rare_tokens.hint("merge"), "block", "left").groupBy(
        "block"
    )
    partial_counts = grouped_blocks.applyInArrow(
        lambda block: model_params.tally(block), _PARTIAL_COUNTS_SCHEMA
    )
    ngram_totals = partial_counts.groupBy("shard").applyInArrow(
        _lookup_ngram_totals, _TOTALS_SCHEMA
    )
    cogrouped = grouped_blocks.cogroup(ngram_totals.groupBy("block"))
    scored = cogrouped.applyInArrow(
        lambda block, totals: model_params.score(block, totals), _SCORES_SCHEMA
    )
    return scored.withColumn("score", F.col("target_loss") - F.col("background_loss"))


def _build_token_blocks(
    batches: Iterator[pa.RecordBatch], tokens_per_block: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per block of whole documents, with tokens encoded as indices (`places`) into a `dictionary`."""

    def iter_block_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        base_offset = 0
        for batch in batches:
            offsets = base_offset + lengths_to_offsets(
                np.asarray(pc.list_value_length(batch["tokens"])) + 1
            )
            block_ids = offsets[:-1] // tokens_per_block
            base_offset = offsets[-1]
            for start, end in pairwise(run_bounds(block_ids)):
                yield block_ids[start], batch[start:end]

    for _, slices in groupby(iter_block_slices(), key=lambda item: item[0]):
        docs = pa.Table.from_batches([batch_slice for _, batch_slice in slices])
        (tokens, lengths), in_target = (
            flatten_lists(docs["tokens"]),
            docs["in_target"].to_numpy(),
        )
        dictionary, indices = np.unique(tokens.view(np.uint64), return_inverse=True)
        list_columns = {
            "doc_ids": docs["doc_id"].combine_chunks(),
            "in_target": in_target,
            "lengths": lengths,
        }
        yield pa.record_batch(
            {
                **{
                    name: pa.ListArray.from_arrays([0, len(docs)], values)
                    for name, values in list_columns.items()
                },
                "dictionary": [_pack_deltas(dictionary)],
                "places": [_pack(indices)],
                "all_tokens": [int(lengths.sum())],
                "target_tokens": [int(lengths[in_target].sum())],
            }
        )


def _find_rare_tokens(
    blocks: DataFrame, min_count: int, num_shards: int
) -> tuple[DataFrame, int]:
    """Return the out-of-vocabulary (`rare`) tokens of each `block`, and the vocabulary size."""

    def count_block_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
            dictionary = _unpack_deltas(row["dictionary"][0])
            indices = _unpack(row["places"][0])
            yield from _shard_partial_counts(
                row["block"][0],
                dictionary,
                indices[None],
                np.zeros(len(indices), bool),
                num_shards,
            ).to_batches()

    def find_rare_in_shard(tallies: pa.Table) -> pa.Table:
        tokens, (_, background_counts), key_indices = _merge_partial_counts(tallies)
        is_rare = background_counts < min_count
        rare_tokens = pa.array(
            [tokens[idx[is_rare[idx]]].view(np.int64) for idx in key_indices],
            pa.list_(pa.int64()),
        )
        result = tallies.select(["block", "shard"]).append_column("rare", rare_tokens)
        return result.append_column(
            "shard_words", pa.repeat(int(np.sum(~is_rare)), len(tallies))
        )

    partial_counts = blocks.select("block", "dictionary", "places").mapInArrow(
        count_block_tokens, _PARTIAL_COUNTS_SCHEMA
    )
    rare_by_shard = materialize(
        partial_counts.groupBy("shard").applyInArrow(
            find_rare_in_shard, _RARE_TOKENS_SCHEMA
        )
    )
    vocabulary_size = (
        rare_by_shard.select("shard", "shard_words")
        .distinct()
        .agg(F.sum("shard_words"))
        .first()[0]
    )
    return (
        rare_by_shard.groupBy("block").agg(
            F.flatten(F.collect_list("rare")).alias("rare")
        ),
        vocabulary_size or 0,
    )


def _shard_partial_counts(
    block_id: pa.Scalar,
    keys: np.ndarray,
    key_indices: np.ndarray,
    in_target: np.ndarray,
    num_shards: int,
) -> pa.Table:
    """Range-partition the sorted `keys` into one row per shard, with their target and background counts."""
    counts = np.stack(
        [
            np.bincount(idx.ravel(), minlength=len(keys))
            for idx in (key_indices[:, in_target], key_indices)
        ]
    )
    shard_ids = ((keys >> 32) * num_shards >> 32).astype(np.int64)
    bounds = run_bounds(shard_ids)
    return pa.table(
        {
            "block": pa.repeat(block_id, len(bounds) - 1),
            "shard": shard_ids[bounds[:-1]],
            "counts": pa.array(
                [_pack(counts[:, start:end]) for start, end in pairwise(bounds)],
                pa.binary(),
            ),
            "keys": pa.array(
                [_pack_deltas(keys[start:end]) for start, end in pairwise(bounds)],
                pa.binary(),
            ),
        }
    )


def _merge_partial_counts(
    tallies: pa.Table,
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return a shard's distinct keys, their target and background totals, and the indices of each input row's keys."""
    keys_per_block = [_unpack_deltas(keys) for keys in tallies["keys"]]
    keys, inverse = np.unique(np.concatenate(keys_per_block), return_inverse=True)
    totals = np.stack(
        [
            np.bincount(inverse, counts).astype(np.int64)
            for counts in _unpack_counts(tallies)
        ]
    )
    return (
        keys,
        totals,
        np.split(
            inverse,
            lengths_to_offsets([len(block_keys) for block_keys in keys_per_block])[
                1:-1
            ],
        ),
    )


def _lookup_ngram_totals(tallies: pa.Table) -> pa.Table:
    """Return the corpus-wide counts of each block's n-grams, preserving the block's key order."""
    _, totals, key_indices = _merge_partial_counts(tallies)
    counts = pa.array([_pack(totals[:, idx]) for idx in key_indices], pa.binary())
    return tallies.select(["block", "shard"]).append_column("counts", counts)


def _unpack_counts(table: pa.Table) -> np.ndarray:
    """Decode the `counts` column into a two-row array of target counts and background counts."""
    return np.hstack([_unpack(counts).reshape(2, -1) for counts in table["counts"]])


def _pack(values: np.ndarray) -> bytes:
    """Losslessly compress 64-bit integers, byte-shuffling them first so that unused high bytes compress away."""
    return zstandard.compress(
        values.ravel().astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1
    )


def _unpack(packed: pa.Scalar) -> np.ndarray:
    return (
        np.frombuffer(zstandard.decompress(packed.as_py()), np.uint8)
        .reshape(8, -1)
        .T.ravel()
        .view("<i8")
    )


def _pack_deltas(keys: np.ndarray) -> bytes:
    """Delta-encode and compress sorted hashes. The deltas need fewer bytes than the hashes."""
    return _pack(np.diff(keys, prepend=np.uint64(0)))


def _unpack_deltas(packed: pa.Scalar) -> np.ndarray:
    return np.cumsum(_unpack(packed).astype(np.uint64))


def _extend(contexts: np.ndarray, tokens: np.ndarray | int) -> np.ndarray:
    """Hash the n-grams formed by appending `tokens` to `contexts`."""
    for _ in range(2):
        contexts = (contexts ^ contexts >> 32) * _HASH_MULTIPLIER
    return contexts + tokens


class _TokenBlock:
    """A block's documents concatenated into one token sequence, with a start token before each document."""

    def __init__(self, row: pa.Table, order: int):
        self.lengths = flatten_lists(row["lengths"])[0]
        doc_offsets = lengths_to_offsets(self.lengths)[:-1]
        dictionary = _unpack_deltas(row["dictionary"][0])
        indices = _unpack(row["places"][0])
        dictionary[
            np.searchsorted(dictionary, flatten_lists(row["rare"])[0].view(np.uint64))
        ] = _UNKNOWN
        tokens = np.insert(dictionary[indices], doc_offsets, _START)
        self.is_start = np.insert(np.zeros(len(indices), bool), doc_offsets, True)
        self.doc = np.repeat(
            np.arange(len(self.lengths), dtype=np.int32), self.lengths + 1
        )
        self.in_target = flatten_lists(row["in_target"])[0][self.doc]

        ngram_hashes, padding = [tokens], tokens[:1]
        for _ in range(order - 1):
            ngram_hashes.append(
                _extend(
                    np.where(self.is_start, padding, np.roll(ngram_hashes[-1], 1)),
                    tokens,
                )
            )
            padding = _extend(padding, _START)
        # `entries[n][i]` is the index into `ngrams` of the (n + 1)-gram ending at position i.
        self.ngrams, inverse = np.unique(
            np.concatenate(ngram_hashes), return_inverse=True
        )
        self.entries = inverse.reshape(order, -1)


@dataclass(frozen=True)
class _ModelParams:
    """Parameters of the target and background models that tasks need in addition to the n-gram counts."""

    order: int
    smoothing: float
    vocabulary_size: int
    target_tokens: int
    all_tokens: int
    shards: int

    def tally(self, row: pa.Table) -> pa.Table:
        """Count a block's n-grams and return one row of partial counts per shard."""
        block = _TokenBlock(row, self.order)
        return _shard_partial_counts(
            row["block"][0], block.ngrams, block.entries, block.in_target, self.shards
        )

    def score(self, row: pa.Table, totals: pa.Table) -> pa.Table:
        """Compute each document's mean loss under both models."""
        block, (target_counts, background_counts) = _TokenBlock(
            row, self.order
        ), _unpack_counts(totals.sort_by("shard"))
        in_doc_counts, num_docs = [], len(block.lengths)
        for idx in block.entries:
            _, inverse, counts = np.unique(
                idx * num_docs + block.doc, return_inverse=True, return_counts=True
            )
            in_doc_counts.append(counts[inverse])

        def compute_losses(
            model_counts: np.ndarray,
            num_tokens: int,
            in_training_set: np.ndarray | bool,
        ) -> pa.Array:
            scale = self.target_tokens / max(num_tokens, 1)
            counts = [
                scale * (model_counts[idx] - doc_counts * in_training_set)
                for idx, doc_counts in zip(block.entries, in_doc_counts)
            ]
            training_size = scale * (
                num_tokens - block.lengths[block.doc].astype(np.int64) * in_training_set
            )
            probs = (counts[0] + 1) / (training_size + self.vocabulary_size)
            for context_counts, ngram_counts in zip(counts, counts[1:]):
                probs = (ngram_counts + self.smoothing * probs) / (
                    np.roll(context_counts, 1) + self.smoothing
                )
            loss_sums = np.bincount(
                block.doc, np.where(block.is_start, 0, -np.log(probs))
            )
            return pa.array(
                loss_sums / np.maximum(block.lengths, 1), mask=block.lengths == 0
            )

        return pa.table(
            {
                "doc_id": pc.list_flatten(row["doc_ids"]),
                "in_target": pc.list_flatten(row["in_target"]),
                "n_tokens": block.lengths.astype(np.int64),
                "target_loss": compute_losses(
                    target_counts, self.target_tokens, block.in_target
                ),
                "background_loss": compute_losses(
                    background_counts, self.all_tokens, True
                ),
            }
        )
