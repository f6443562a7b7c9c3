"""The baseline: class-balanced logistic regression on standardized inputs.

With only 30 terms, each task can work out its share of the whole Hessian. Started from the fit to
a small sample, Newton's method then needs only a few passes over the data, where MLlib's L-BFGS needs
over a hundred on these heavy-tailed inputs. The rows are never standardized: their moments come from the
pass that packs them, and the scaling is applied to each pass's gradient and Hessian.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.concurrency import run_concurrently
from riskloom.functions.numeric import sigmoid, sql_double
from riskloom.models.bundle import Model
from riskloom.models.packed_rows import (
    NUMERIC_INPUTS,
    warm_up_allocator,
    merged_moments,
    compute_moments,
    select_compact_inputs,
    to_numeric_matrix,
    scaler_from_moments,
    append_one_hot,
)
from riskloom.models.training_set import TrainingSet
from riskloom.models.vectors import sum_of_parts
from riskloom.operators.matrix import Scaler
from riskloom.schemas import MODEL_INPUTS

INVERSE_PENALTY = 1.0
MAX_ITERATIONS = 200
# The search ends when a full step promises to lower the objective by less than this share.
TOLERANCE = 1e-7
# About this many rows of each class, and as many outlying ones, give the starting point, but not the result.
WARM_START_ROWS = 20_000

_N_PARAMS = len(MODEL_INPUTS) + 1


@dataclass(frozen=True)
class FitResult:
    """A fitted model, the objective at its coefficients, and the number of passes that it took."""

    model: Model
    objective: float
    iterations: int


def fit(
    data: TrainingSet,
    inverse_penalty: float = INVERSE_PENALTY,
    max_iterations: int = MAX_ITERATIONS,
) -> FitResult:
    """Minimize half the squared coefficients plus ``inverse_penalty`` times the weighted log loss.

    The intercept, which is the last term, is not penalized.
    """
    class_sizes = np.array([data.weights.n_legitimate, data.weights.n_fraud])
    class_weights = inverse_penalty * class_sizes.sum() / np.maximum(2 * class_sizes, 1)
    rows = select_compact_inputs(data.part("train"), data.fills)
    n_parts = rows.rdd.getNumPartitions()
    blocks = rows.mapInArrow(
        partial(_pack_batches, class_sizes),
        "block binary, moments binary, sample binary",
    ).persist()

    def merged(
        column: str, of_value: Callable, size: int, add: Callable = sum
    ) -> np.ndarray:
        return sum_of_parts(
            blocks.select(column),
            partial(_aggregate_partition, of_value, add),
            n_parts,
            size,
            add,
        )

    def over_all_rows(terms: np.ndarray) -> np.ndarray:
        return merged(
            "block",
            partial(_block_loss_sums, class_weights, terms),
            1 + _N_PARAMS + _N_PARAMS**2,
        )

    try:
        moments, samples = run_concurrently(
            rows.sparkSession,
            partial(
                merged, "moments", np.frombuffer, 5 * len(MODEL_INPUTS), merged_moments
            ),
            blocks.select("sample").filter("length(sample) > 0").toArrow,
        )
        scaler = scaler_from_moments(moments)
        sample = (
            np.frombuffer(b"".join(samples["sample"].to_pylist()))
            .reshape(-1, _N_PARAMS + 1)
            .T
        )
        inputs = sample[:-2]
        labels = sample[-2].astype(int)
        chances = sample[-1]
        over_sample = partial(
            _loss_sums, inputs, labels, class_weights[labels] / chances
        )
        start, *_ = _minimize(
            partial(_standardized_loss_sums, scaler, over_sample),
            np.zeros(_N_PARAMS),
            max_iterations,
        )
        best, least, iterations = _minimize(
            partial(_standardized_loss_sums, scaler, over_all_rows),
            start,
            max_iterations,
        )
    finally:
        blocks.unpersist()
    model = Model(
        "logistic_regression", data.fills, float(best[-1]), scaler, best[:-1].tolist()
    )
    return FitResult(model, least, iterations)


def score(model: Model, features: DataFrame) -> DataFrame:
    """Add the fraud probability as ``score``, without leaving the JVM."""
    inputs = model.scaler.expressions(model.fills).values()
    terms = (
        f"{sql_double(weight)} * ({value})"
        for weight, value in zip(model.coef, inputs, strict=True)
    )
    return features.withColumn(
        "score", sigmoid(F.expr(" + ".join([sql_double(model.intercept), *terms])))
    )


def _minimize(
    sums_at: Callable[[np.ndarray], np.ndarray], best: np.ndarray, max_iterations: int
) -> tuple[np.ndarray, float, int]:
    """Newton steps, shortened while they do not help. Returns the terms, their objective and the evaluations."""
    penalized = np.append(np.ones(_N_PARAMS - 1), 0)
    least = np.inf
    step = np.zeros(_N_PARAMS)
    iterations = 0
    while iterations < max_iterations:
        iterations += 1
        terms = best - step
        (loss,), gradient, hessian = np.split(sums_at(terms), [1, 1 + _N_PARAMS])
        objective = float(loss + penalized @ terms**2 / 2)
        if not objective < least:
            step /= 4
            continue
        best = terms
        least = objective
        gradient = gradient + penalized * terms
        step = np.linalg.lstsq(
            hessian.reshape(_N_PARAMS, _N_PARAMS) + np.diag(penalized), gradient
        )[0]
        if gradient @ step / 2 <= TOLERANCE * max(least, 1):
            break
    return best, least, iterations


def _standardized_loss_sums(
    scaler: Scaler, raw_sums_at: Callable[[np.ndarray], np.ndarray], terms: np.ndarray
) -> np.ndarray:
    """The sums for terms of the standardized inputs, by the chain rule from those for the raw inputs."""
    to_raw = np.diag(np.append(1 / np.array(scaler.divisors), 1))
    to_raw[-1, :-1] = -np.divide(scaler.means, scaler.divisors)
    loss, gradient, hessian = np.split(raw_sums_at(to_raw @ terms), [1, 1 + _N_PARAMS])
    return np.hstack(
        [
            loss,
            gradient @ to_raw,
            (to_raw.T @ hessian.reshape(_N_PARAMS, _N_PARAMS) @ to_raw).ravel(),
        ]
    )


def _pack_batches(
    class_sizes: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Each batch as a block in single precision, with its exact moments and its sampled rows.

    Rows far from the batch's mean shape the fit most, so they are the likelier to be sampled, and weigh the less.
    """
    warm_up_allocator()
    for batch in batches:
        numbers = to_numeric_matrix(batch)
        categories = batch["category"].to_numpy()
        labels = batch["label"].to_numpy()
        moments = compute_moments(inputs := append_one_hot(numbers, categories))
        own = scaler_from_moments(moments)
        remoteness = (
            np.power(own.divisors, -2.0)
            @ np.square(inputs - np.c_[own.means])
            / len(inputs)
        )
        chances = np.minimum(
            WARM_START_ROWS
            * np.maximum(1 / class_sizes[labels], remoteness / class_sizes.sum()),
            1,
        )
        drawn = np.flatnonzero(batch["draw"].to_numpy() / 2.0**64 + 0.5 < chances)
        block = (
            numbers.astype("<f4").tobytes() + categories.tobytes() + labels.tobytes()
        )
        sample = np.vstack([inputs[:, drawn], labels[drawn], chances[drawn]]).T
        yield pa.record_batch(
            {
                "block": [block],
                "moments": [moments.tobytes()],
                "sample": [sample.tobytes()],
            }
        )


def _aggregate_partition(
    of_value: Callable, add: Callable, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple]:
    warm_up_allocator()
    if parts := [
        of_value(value.as_buffer()) for batch in batches for value in batch.column(0)
    ]:
        yield TaskContext.get().partitionId(), add(parts)


def _block_loss_sums(
    class_weights: np.ndarray, terms: np.ndarray, block: pa.Buffer
) -> np.ndarray:
    n_rows = len(block) // (4 * len(NUMERIC_INPUTS) + 2)
    numbers, categories, labels = np.split(
        np.frombuffer(block, np.int8), [-2 * n_rows, -n_rows]
    )
    inputs = append_one_hot(numbers.view("<f4").reshape(-1, n_rows), categories)
    return _loss_sums(inputs, labels, class_weights[labels], terms)


def _loss_sums(
    inputs: np.ndarray, labels: np.ndarray, weights: np.ndarray, terms: np.ndarray
) -> np.ndarray:
    """The weighted log loss of the rows in the columns of ``inputs``, followed by its gradient and its Hessian."""
    inputs = np.vstack([inputs, np.ones(len(labels))])
    logits = terms @ inputs
    softplus = np.maximum(logits, 0) + np.log1p(np.exp(-np.abs(logits)))
    chance = np.exp(logits - softplus)
    loss = weights @ (softplus - labels * logits)
    gradient = inputs @ (weights * (chance - labels))
    inputs *= np.sqrt(weights * chance * (1 - chance))
    return np.hstack([loss, gradient, (inputs @ inputs.T).ravel()])
