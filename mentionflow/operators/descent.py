"""The path that the classifier's weights take during training, to find the iteration at which to stop.

MLlib returns weights after the last iteration only. Here the same objective (weighted multinomial log-loss
with an L2 penalty on standardised features) is minimised by the same method, limited-memory BFGS, but the weights can
be looked at after each iteration. An iteration costs one pass over the examples and sends one gradient to
the driver.
"""

from __future__ import annotations

import pickle
from collections import deque
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Examples that are worked on together.
BLOCK = 2_000
#: Sums of gradients that are formed side by side before the last one.
GROUPS = 8


def _blocks(examples: DataFrame) -> RDD:
    """(place, value, row, label, weight) of the features of ``label, weight, features``, for ``BLOCK`` examples at a time."""
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                part = batch.slice(start, BLOCK)
                label, weight = part["label"].to_numpy().astype(int), part["weight"].to_numpy()
                row = np.repeat(np.arange(len(label)), pc.list_value_length(part["value"]).to_numpy())
                block = part["place"].flatten().to_numpy(), part["value"].flatten().to_numpy(), row, label, weight
                yield pa.RecordBatch.from_pydict({"block": [pickle.dumps(block)]})

    vector = examples.select("label", "weight", F.unwrap_udt("features").alias("v"))
    places = F.coalesce("v.indices", F.sequence(F.lit(0), F.size("v.values") - 1))  # a dense vector has no indices
    entries = vector.select("label", "weight", places.alias("place"), F.col("v.values").alias("value"))
    return entries.mapInArrow(packed, "block binary").rdd.map(lambda x: pickle.loads(x["block"])).cache()


def _log_shares(block: tuple, weights: np.ndarray, intercepts: np.ndarray) -> np.ndarray:
    """The logarithm of each class's probability for each example."""
    place, value, row, label, _ = block
    margin = np.stack([np.bincount(row, value * w[place], len(label)) for w in weights], 1) + intercepts
    margin -= margin.max(axis=1, keepdims=True)
    return margin - np.log(np.exp(margin).sum(axis=1, keepdims=True))


def _loss_and_gradient(block: tuple, weights: np.ndarray, intercepts: np.ndarray) -> np.ndarray:
    """The summed loss, then its gradient by intercepts and by weights, in one array."""
    place, value, row, label, weight = block
    logs, at = _log_shares(block, weights, intercepts), np.arange(len(label))
    slope = np.exp(logs)
    slope[at, label] -= 1
    slope *= weight[:, None]
    by_weight = [np.bincount(place, value * s[row], weights.shape[1]) for s in slope.T]
    return np.concatenate([[-(weight * logs[at, label]).sum()], slope.sum(axis=0), *by_weight])


def _total(blocks: RDD, function: Callable, *weights: np.ndarray) -> np.ndarray:
    """The sum of ``function`` over all blocks; only the last sum reaches the driver."""
    shared = blocks.context.broadcast(weights)

    def of_partition(number: int, part: Iterator[tuple]) -> Iterator[tuple]:
        total = None
        for block in part:
            found = function(block, *shared.value)
            total = found if total is None else total + found
        return iter([] if total is None else [(number % GROUPS, total)])

    sums = blocks.mapPartitionsWithIndex(of_partition).reduceByKey(np.add, GROUPS)
    total = sums.map(lambda x: (0, x[1])).reduceByKey(np.add, 1).values().first()
    shared.destroy()
    return total


def _line_search(at: Callable, value: float, slope: float, step: float):
    """A point along a line that meets the strong Wolfe conditions; ``at(step)`` gives (step, value, slope, ...)."""
    def too_high(point, low):
        return point[1] > value + 1e-4 * point[0] * slope or point[1] >= low[1]

    low, high = (0.0, value, slope), None
    for _ in range(20):
        if high:  # the least value of the cubic through both ends, not too close to either
            (a, fa, da), (b, fb, db) = sorted((low[:3], high[:3]))
            d1 = da + db - 3 * (fa - fb) / (a - b)
            d2 = np.sqrt(max(d1 * d1 - da * db, 0))
            step = np.clip(b - (b - a) * (db + d2 - d1) / (db - da + 2 * d2), a + 0.1 * (b - a), b - 0.1 * (b - a))
        point = at(step)
        if too_high(point, low):
            high = point
        elif abs(point[2]) <= 0.9 * abs(slope):
            return point
        else:
            if point[2] * ((high[0] if high else np.inf) - low[0]) >= 0:
                high = low
            low = point
            step *= 1.5
    return None


def descend(function: Callable, x: np.ndarray, memory: int = 10) -> Iterator[np.ndarray]:
    """The points that limited-memory BFGS reaches, one for each iteration; the last one again and again once it can't get lower.

    ``function`` gives the value and the gradient at a point.
    """
    value, gradient = function(x)
    steps: deque = deque(maxlen=memory)
    while np.linalg.norm(gradient) > 1e-8:
        direction, used = -gradient, []
        for s, y in reversed(steps):
            used.append(s @ direction / (s @ y))
            direction = direction - used[-1] * y
        if steps:
            s, y = steps[-1]
            direction = direction * (s @ y / (y @ y))
        for s, y in steps:
            direction = direction + s * (used.pop() - y @ direction / (s @ y))

        def at(step):
            found, slope = function(x + step * direction)
            return step, found, slope @ direction, slope

        point = _line_search(at, value, gradient @ direction, 1.0 if steps else 1 / np.linalg.norm(direction))
        if point is None:
            break
        step, value, _, new = point
        steps.append((step * direction, new - gradient))
        x, gradient = x + step * direction, new
        yield x
    while True:
        yield x


def held_out_losses(train: DataFrame, valid: DataFrame, n_classes: int, reg_param: float) -> Iterator[float]:
    """The mean log-loss on ``valid`` after each iteration of training on ``train``.

    Both have ``features`` and ``label``, and ``train`` a ``weight`` too.
    """
    mean, std = train.select(Summarizer.metrics("mean", "std").summary(F.col("features"), F.col("weight")).alias("s")).select("s.mean", "s.std").first()
    mean, std = mean.toArray(), std.toArray()
    scale = np.divide(1, std, out=np.zeros_like(std), where=std > 0)
    sizes = {int(x["label"]): x["size"] for x in train.groupBy("label").agg(F.sum("weight").alias("size")).collect()}
    sizes = np.array([sizes.get(k, 0.0) for k in range(n_classes)])
    examples = _blocks(train)
    others = _blocks(valid.withColumn("weight", F.lit(1.0)))
    n_valid = valid.count()

    def unscaled(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        weights = x[n_classes:].reshape(n_classes, -1) * scale
        return weights, x[:n_classes] - weights @ mean

    def objective(x: np.ndarray) -> tuple[float, np.ndarray]:
        total = _total(examples, _loss_and_gradient, *unscaled(x)) / sizes.sum()
        by_intercept = total[1:n_classes + 1]
        by_weight = (total[n_classes + 1:].reshape(n_classes, -1) - np.outer(by_intercept, mean)) * scale
        penalised = x[n_classes:]
        return total[0] + reg_param / 2 * penalised @ penalised, np.concatenate([by_intercept, by_weight.ravel() + reg_param * penalised])

    def loss(block: tuple, weights: np.ndarray, intercepts: np.ndarray) -> float:
        logs = _log_shares(block, weights, intercepts)[np.arange(len(block[3])), block[3]]
        return -np.maximum(logs, np.log(1e-15)).sum()

    # Where MLlib starts: by class sizes, with 0 for classes after the last one that occurs.
    start = np.zeros(n_classes * (1 + len(mean)))
    known = np.log1p(np.trim_zeros(sizes, "b"))
    start[:len(known)] = known - known.mean()
    try:
        for x in descend(objective, start):
            yield float(_total(others, loss, *unscaled(x))) / n_valid if n_valid else 0.0
    finally:
        examples.unpersist()
        others.unpersist()
