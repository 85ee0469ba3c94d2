"""Shared classifier utilities: bounded sampling of labelled texts and fitting of small models.

Features are extracted on the executors and only the features are collected, so the memory needed
for training depends on the sample limit rather than the corpus size.
"""

from collections import deque
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    lit,
    max_by,
    pmod,
    row_number,
    xxhash64,
)

from tallyhouse.llm.texts import to_list_array
from tallyhouse.runtime import checkpoint, collect_bounded, create_small_df

MAX_CLASSES = 1_000

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]
Loss = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


def stratified_sample(documents: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Sample up to ``limit`` documents, with equal class quotas, as ``text``, ``label``, ``weight``.

    ``labels`` has ``doc_id`` and ``label`` columns. ``weight`` is the number of labelled documents
    each sampled one represents. Sampling is based on a hash of the id, and the ``draw`` column
    provides a deterministic sort key. Null ids and labels are dropped, duplicate ids resolve to the
    maximum label and text, and null texts become empty strings.
    """
    spark = documents.sparkSession
    valid_labels = labels.select("doc_id", "label").dropna()
    label_counts = valid_labels.groupBy("label").agg(count("*").alias("size"))
    classes = collect_bounded(label_counts, min(MAX_CLASSES, limit), "classes")
    class_sizes = create_small_df(spark, classes, label_counts.schema.toDDL())
    quota = limit // max(len(classes), 1)

    # Pre-filter to about twice the quota so that the window ranks a bounded number of ids.
    id_hash = xxhash64("doc_id")
    candidates = valid_labels.join(broadcast(class_sizes), "label")
    candidates = candidates.filter(pmod(id_hash, "size") < 2 * quota).groupBy("doc_id")
    candidates = candidates.agg(
        F.max("label").alias("label"), max_by("size", "label").alias("size")
    )
    rank = row_number().over(Window.partitionBy("label").orderBy(id_hash))
    sampled_ids = candidates.withColumn("place", rank).filter(col("place") <= quota)

    weight = greatest(col("size") / quota, lit(1.0)).alias("weight")
    texts = documents.select("doc_id", "text").join(broadcast(sampled_ids), "doc_id")
    # Rehash, because the ids sampled from a large class are biased towards small hashes.
    sample = texts.groupBy(xxhash64(id_hash).alias("draw"), "label", weight).agg(
        coalesce(F.max("text"), lit("")).alias("text")
    )
    return checkpoint(sample.coalesce(spark.sparkContext.defaultParallelism))


def matrix_to_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to an Arrow list array of floats."""
    num_rows, num_cols = matrix.shape
    return to_list_array(
        matrix.astype(np.float32).ravel(), num_cols * np.arange(num_rows + 1)
    )


def vectors_to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Convert the output of ``matrix_to_vectors`` back to a matrix. Requires at least one row."""
    return vectors.combine_chunks().flatten().to_numpy().reshape(len(vectors), -1)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def logistic_loss(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the logistic loss and its derivative."""
    return np.logaddexp(0, -margins), -sigmoid(-margins)


def squared_hinge_loss(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the squared hinge (SVM) loss and its derivative."""
    hinge = np.maximum(1 - margins, 0)
    return hinge**2, -2 * hinge


def minimize_lbfgs(
    objective: Objective, num_params: int, max_iter: int = 150
) -> np.ndarray:
    """Minimise a smooth convex ``objective``, which returns its value and gradient, with L-BFGS."""
    x = np.zeros(num_params)
    value, gradient = objective(x)
    history = deque(maxlen=10)
    scale = 1 / (1 + np.linalg.norm(gradient))
    for _ in range(max_iter):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        direction = direction * scale
        for step, grad_diff in history:
            direction = (
                direction
                + (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
            )
        while (trial := objective(x + direction))[
            0
        ] > value + 1e-4 * gradient @ direction:
            direction = direction / 2
        improvement = value - trial[0]
        grad_diff = trial[1] - gradient
        x, (value, gradient) = x + direction, trial
        if improvement <= 1e-6 * abs(value) or direction @ grad_diff <= 0:
            break
        history.append((direction, grad_diff))
        scale = direction @ grad_diff / (grad_diff @ grad_diff)
    return x


def fit_linear_model(
    features: np.ndarray,
    targets: np.ndarray,
    weights: np.ndarray,
    loss: Loss,
    l2_penalty: float,
) -> np.ndarray:
    """Fit a column of coefficients for each column of ``targets`` (+1 or -1 per example).

    Minimises the weighted sum of losses plus ``l2_penalty`` times half the squared coefficient norm.
    """
    shape = features.shape[1], targets.shape[1]

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        losses, margin_grads = loss(
            targets * (features @ params.reshape(shape).astype(features.dtype))
        )
        score_grads = (weights[:, None] * targets * margin_grads).astype(features.dtype)
        value = (weights @ losses).sum() + l2_penalty * (params @ params) / 2
        return value, (features.T @ score_grads).ravel() + l2_penalty * params

    return minimize_lbfgs(objective, shape[0] * shape[1]).reshape(shape)
