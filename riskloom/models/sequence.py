"""An LSTM over each account's most recent transactions, with data-parallel training.

Windows are never materialized, as that would duplicate every row twenty times. Tasks receive blocks of
consecutive rows and build windows by index. Each training epoch has a bounded number of rounds (``turns``), each one
Spark job, and the number of shards grows with the row count. In a round, every shard trains the global weights on its
own slice of blocks (``share``), and the updates are averaged (federated averaging, McMahan et al., 2017). The mean update
alone would make only as much progress as a single shard, so a line search scales it up for as long as that lowers the
loss on a sample of training windows. Shard and round counts depend on the config and the data, never on the cluster.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import batched
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.models import lstm_cell
from riskloom.models.bundle import Model
from riskloom.models.packed_rows import warm_up_allocator
from riskloom.models.training_set import TrainingSet
from riskloom.models.vectors import as_matrix, sum_of_parts
from riskloom.operators.sampling import sample_histories
from riskloom.operators.sequences import SEQUENCE_LENGTH, build_step_blocks
from riskloom.operators.skew import apply_bloom_filter
from riskloom.schemas import MODEL_INPUTS
from riskloom.sources.scratch import stage

# Blocks are hash-partitioned into slices, so small blocks keep the slices balanced.
TRAINING_BLOCK_ROWS = 64
# Approximate bounds on the mini-batches per slice. Up to INITIAL_SHARDS shards are used before rounds are added.
MIN_SHARE_BATCHES, MAX_SHARE_BATCHES = 8, 64
INITIAL_SHARDS = 8
# Line search multipliers for a round's mean update, and the approximate windows per class used to evaluate them.
GAIN_CANDIDATES = (1, 2, 3, 4, 6, 8)
PROBE_WINDOWS = 512
SCORING_CHUNK_ROWS = 256

_BLOCK_ORDER = ("account_id", "_block", "account_txn_seq_num")


@dataclass(frozen=True)
class TrainingConfig:
    """Network dimensions and training hyperparameters."""

    sequence_length: int = SEQUENCE_LENGTH
    hidden_units: int = 64
    layers: int = 1
    passes: int = 3
    batch_rows: int = 512
    learning_rate: float = 0.001
    seed: int = 42
    shards: int | None = None
    """Number of tasks that can train in parallel. Defaults to enough to keep each slice within ``MAX_SHARE_BATCHES``."""
    turns: int = 4
    """Maximum number of weight-averaging rounds per epoch."""
    n_accounts: int | None = None
    """If set, fit only on the training rows of this many sampled accounts."""

    @property
    def shape(self) -> tuple[int, int, int]:
        """The number of inputs, hidden units and layers."""
        return len(MODEL_INPUTS), self.hidden_units, self.layers

    def for_rows(self, n_rows: int) -> TrainingConfig:
        """Return a copy with the shard and round counts resolved for ``n_rows`` training rows."""
        n_batches = n_rows / self.batch_rows
        n_slices = max(int(n_batches / MIN_SHARE_BATCHES), 1)
        shards = self.shards or max(
            min(n_slices, INITIAL_SHARDS),
            math.ceil(n_batches / MAX_SHARE_BATCHES / self.turns),
        )
        return replace(
            self, shards=shards, turns=min(math.ceil(n_slices / shards), self.turns)
        )


@dataclass(frozen=True)
class FitResult:
    """A trained model, its mean loss per epoch, and the config that reproduces it on the same data."""

    model: Model
    pass_losses: list[float]
    settings: TrainingConfig


@dataclass(frozen=True)
class ShardedDataset:
    """The ``n_rows`` training rows, partitioned by shard and round according to ``settings``."""

    table: DataFrame
    n_rows: int
    settings: TrainingConfig

    @classmethod
    def deal(cls, data: TrainingSet, settings: TrainingConfig) -> ShardedDataset:
        """Shard and materialize the training rows. The result is reusable for any network size and for shorter windows."""
        rows, n_rows = data.part("train"), data.n_train
        if settings.n_accounts is not None:
            rows = stage(sample_histories(rows, settings.n_accounts, settings.seed))
            n_rows = rows.count()
        settings = settings.for_rows(n_rows)
        slice_id = F.pmod(
            F.xxhash64(F.lit(settings.seed), "account_id", "_block"),
            settings.shards * settings.turns,
        )
        slices_df = (
            build_step_blocks(
                rows,
                data.fills,
                data.scaler,
                ["y_true"],
                settings.sequence_length,
                TRAINING_BLOCK_ROWS,
            )
            .withColumns(
                {"_step": F.col("_step").cast("array<float>"), "_share": slice_id}
            )
            .selectExpr(
                "*",
                f"int(_share % {settings.shards}) as shard",
                f"int(_share div {settings.shards}) as turn",
            )
            .repartitionById(settings.shards, "shard")
            .groupBy("shard", "turn")
            .applyInArrow(_pack_shard, "shard int, turn int, share binary")
        )
        return cls(stage(slices_df, partition_by=["turn"]), n_rows, settings)

    def serve(self, settings: TrainingConfig) -> bool:
        """Return whether this dataset gives ``settings`` the same windows in every slice as resharding would."""
        get_sharding_params = attrgetter("seed", "shards", "turns", "n_accounts")
        return (
            get_sharding_params(settings) == get_sharding_params(self.settings)
            and settings.sequence_length <= self.settings.sequence_length
        )


def fit(
    data: TrainingSet, settings: TrainingConfig, sharded: ShardedDataset | None = None
) -> FitResult:
    """Train on every training row once per epoch, in at most ``passes * turns`` rounds regardless of the row count.

    Pass ``sharded`` to reuse one sharded dataset across several fits on the same ``data``.
    """
    sharded = sharded or ShardedDataset.deal(data, settings)
    slices_df = sharded.table
    n_rows = sharded.n_rows
    settings = settings.for_rows(sharded.n_rows)
    if not sharded.serve(settings):
        raise ValueError("the rows were dealt for other shards or for shorter windows")

    loss_estimator = _LossEstimator.of(
        slices_df,
        settings,
        n_rows * (data.weights.contamination or 0),
        n_rows,
        data.weights.pos_weight,
    )
    state = lstm_cell.init_optimizer_state(*settings.shape, settings.seed)
    losses = []
    for epoch in range(settings.passes):
        loss = 0.0
        for round_id in range(settings.turns):
            train_fn = partial(
                _train_shards, state, settings, data.weights.pos_weight, epoch
            )
            totals = sum_of_parts(
                slices_df.filter(F.col("turn") == round_id),
                train_fn,
                settings.shards,
                3 * len(state[0]),
            )
            if totals.any():
                *moments, (n_updates, _) = np.split(
                    totals[:-1] / totals[-2], len(state[0]) * np.arange(1, 4)
                )
                weights = loss_estimator.stretch(
                    state[0], moments.pop(0) - state[0], settings
                )
                state = (weights, *moments, n_updates)
                loss = loss + float(totals[-1])
        losses.append(loss / max(n_rows, 1))

    layers, coef, intercept = lstm_cell.unpack(state[0], *settings.shape)
    gate_rows = [row for layer in layers for row in layer.tolist()]
    model = Model(
        "lstm",
        data.fills,
        float(intercept),
        data.scaler,
        coef.tolist(),
        gate_rows,
        settings.sequence_length,
    )
    return FitResult(model, losses, settings)


def score(model: Model, features: DataFrame, wanted: Column) -> DataFrame:
    """Return the rows matching ``wanted`` with a ``score`` column. Other rows of ``features`` only provide history."""
    layers = [
        np.array(rows) for rows in batched(model.gate_weights, 4 * len(model.coef))
    ]
    weights = layers, np.array(model.coef), model.intercept
    length = model.sequence_length

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        warm_up_allocator()
        steps = np.empty((0, len(MODEL_INPUTS)))
        for batch in batches:
            previous_steps = steps[-length:]
            steps = np.vstack([previous_steps, as_matrix(batch["_step"])])
            target_indices = np.flatnonzero(
                batch["_is_target"].to_numpy(zero_copy_only=False)
            )
            seq_nums = batch["account_txn_seq_num"].to_numpy()
            logits = [
                lstm_cell.forward(
                    *weights,
                    _build_windows(
                        steps, chunk + len(previous_steps), seq_nums[chunk], length
                    ),
                )
                for chunk in np.array_split(
                    target_indices, len(target_indices) // SCORING_CHUNK_ROWS + 1
                )
            ]
            scores = pa.array(lstm_cell.sigmoid(np.concatenate(logits)))
            yield batch.drop_columns(["_step", "_is_target"]).take(
                target_indices
            ).append_column("score", scores)

    marked_df = features.withColumn("_is_target", wanted)
    blocks_df = (
        build_step_blocks(
            marked_df, model.fills, model.scaler, marked_df.columns, length
        )
        .repartition("account_id", "_block")
        .sortWithinPartitions(*_BLOCK_ORDER)
        .selectExpr(
            *features.columns, "_step", "_is_target and not _is_copy as _is_target"
        )
    )
    return blocks_df.mapInArrow(
        score_partition, f"{features.schema.toNullable().toDDL()}, score double"
    )


def filter_to_window_context(
    features: DataFrame, wanted: Column, length: int
) -> DataFrame:
    """Keep all rows in the windows of the ``wanted`` rows, plus a few extras. The rest are dropped before any shuffle."""
    bucket_expr = f"account_txn_seq_num div {length}"
    required_buckets = features.filter(wanted).selectExpr(
        "account_id", f"explode(array({bucket_expr} - 1, {bucket_expr})) as _at"
    )
    keyed_df = features.withColumn(
        "_stretch", F.xxhash64("account_id", F.expr(bucket_expr))
    )
    return apply_bloom_filter(
        keyed_df,
        required_buckets.select(F.xxhash64("account_id", "_at").alias("_stretch")),
        "_stretch",
    ).drop("_stretch")


def _pack_shard(key: tuple, rows: pa.Table) -> pa.Table:
    """Serialize a shard's rows for one round into one binary value, so a round needs no shuffle or row conversion."""
    rows = rows.sort_by([(name, "ascending") for name in _BLOCK_ORDER])
    columns = (
        as_matrix(rows["_step"]),
        rows["account_txn_seq_num"],
        rows["y_true"],
        rows["_is_copy"],
    )
    return pa.table(
        {
            "shard": [key[0]],
            "turn": [key[1]],
            "share": [np.column_stack(columns).astype("f4").tobytes()],
        }
    )


def _unpack_shards(
    batches: Iterable[pa.RecordBatch], seed: int, rng_stream: int
) -> Iterator[tuple]:
    """Yield each slice's shard ID, steps, sequence numbers, labels, shuffled indices of non-overlap rows, and RNG."""
    for batch in batches:
        for shard, round_id, payload in zip(
            batch["shard"].tolist(), batch["turn"].tolist(), batch["share"], strict=True
        ):
            rows = np.frombuffer(payload.as_py(), "f4").reshape(
                -1, len(MODEL_INPUTS) + 3
            )
            seq_nums, labels, is_copy = rows[:, -3:].T
            rng = np.random.default_rng([seed, rng_stream, round_id, shard])
            yield shard, rows[:, :-3], seq_nums, labels, rng.permutation(
                np.flatnonzero(is_copy == 0)
            ), rng


def _train_shards(
    state: tuple,
    settings: TrainingConfig,
    fraud_weight: float,
    pass_number: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    """Train once over each slice, starting from ``state``. Yields its row-weighted new state, row count and total loss."""
    warm_up_allocator()
    for shard, steps, seq_nums, labels, target_indices, _ in _unpack_shards(
        batches, settings.seed, pass_number
    ):
        local_state, loss = state, 0.0
        for start in range(0, len(target_indices), settings.batch_rows):
            batch = target_indices[start : start + settings.batch_rows]
            windows = _build_windows(
                steps, batch, seq_nums[batch], settings.sequence_length
            )
            weights = lstm_cell.unpack(
                local_state[0].astype(steps.dtype), *settings.shape
            )
            batch_loss, gradient = lstm_cell.loss_and_gradient(
                *weights, windows, labels[batch], fraud_weight
            )
            local_state = lstm_cell.adam_step(
                local_state, gradient, settings.learning_rate
            )
            loss += batch_loss * len(batch)
        yield shard, np.hstack(
            [np.hstack([*local_state, 1]) * len(target_indices), loss]
        )


@dataclass(frozen=True)
class _LossEstimator:
    """A bounded, stratified sample of training windows, weighted to estimate the training loss."""

    windows: np.ndarray
    labels: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(
        cls,
        slices_df: DataFrame,
        settings: TrainingConfig,
        n_fraud: float,
        n_rows: int,
        fraud_weight: float,
    ) -> _LossEstimator:
        sampling_rates = PROBE_WINDOWS / np.maximum(
            [n_rows - n_fraud, n_fraud], PROBE_WINDOWS
        )
        shape = settings.sequence_length, len(MODEL_INPUTS)

        def sample_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for _, steps, seq_nums, labels, target_indices, rng in _unpack_shards(
                batches, settings.seed, settings.passes
            ):
                sampled = target_indices[
                    rng.random(len(target_indices))
                    < sampling_rates[labels[target_indices].astype(int)]
                ]
                windows = [
                    window.tobytes()
                    for window in _build_windows(
                        steps, sampled, seq_nums[sampled], shape[0]
                    ).transpose(2, 0, 1)
                ]
                yield pa.record_batch(
                    {
                        "window": pa.array(windows, pa.binary()),
                        "label": labels[sampled].astype("i4"),
                    }
                )

        sampled = slices_df.mapInArrow(
            sample_partition, "window binary, label int"
        ).toArrow()
        sampled = sampled.sort_by([("window", "ascending"), ("label", "ascending")])
        windows = (
            np.frombuffer(b"".join(sampled["window"].to_pylist()), "f4")
            .reshape(-1, *shape)
            .transpose(1, 2, 0)
        )
        labels = sampled["label"].to_numpy()
        return cls(
            windows.copy(),
            labels,
            (np.array([1, fraud_weight]) / sampling_rates)[labels],
        )

    def stretch(
        self, weights: np.ndarray, update: np.ndarray, settings: TrainingConfig
    ) -> np.ndarray:
        """Line search: apply ``update`` scaled by the last gain that lowered the loss, capped at the shard count."""
        best_weights, best_loss = weights + update, np.inf
        for gain in GAIN_CANDIDATES[
            : np.searchsorted(GAIN_CANDIDATES, settings.shards, "right")
        ]:
            candidate = weights + gain * update
            logits = lstm_cell.forward(
                *lstm_cell.unpack(candidate.astype("f4"), *settings.shape), self.windows
            )
            loss = self.weights @ (np.logaddexp(0, logits) - logits * self.labels)
            if not loss < best_loss:
                break
            best_weights, best_loss = candidate, loss
        return best_weights


def _build_windows(
    steps: np.ndarray, target_indices: np.ndarray, seq_nums: np.ndarray, length: int
) -> np.ndarray:
    """Build the targets' windows with shape (step, input, target), zero-padded before an account's first row."""
    lags = np.arange(length - 1, -1, -1)[:, None]
    is_valid = lags < seq_nums
    windows = steps[np.where(is_valid, target_indices - lags, 0)]
    windows[~is_valid] = 0
    return windows.transpose(0, 2, 1)
