"""Quality classifier: a byte-level convolutional network in NumPy.

Learned filters slide over the UTF-8 bytes of a text, in overlapping chunks
that together cover the whole document. Each filter keeps its strongest
response anywhere in the document, and a logistic layer combines the responses
into one probability. The network is trained on a bounded sample of labelled
documents; scoring is a column expression that only sends the text to Python.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.session import ship_package

SAMPLE_ROWS = 4000  # labelled documents to train on at most
SAMPLE_CHARS = 20_000  # of each of them at most, from its middle; bounds what the driver holds
FILTERS, WIDTH, DEPTH = 32, 8, 8  # filters of WIDTH bytes, each byte as DEPTH numbers
CHUNK = 8192  # bytes convolved at a time
CROP = 1024  # bytes of each text that one training step sees
THRESHOLD = 0.3


@dataclass
class ByteNetwork:
    """Byte vectors, filters, and the logistic layer over their pooled responses."""

    vectors: np.ndarray  # 256 x DEPTH
    filters: np.ndarray  # WIDTH * DEPTH x FILTERS
    weights: np.ndarray  # FILTERS
    bias: float

    def responses(self, data: np.ndarray) -> np.ndarray:
        """Each filter's response at every window of ``data``, the bytes of one chunk or of equal rows."""
        windows = np.lib.stride_tricks.sliding_window_view(data, WIDTH, axis=-1)
        return self.vectors[windows].reshape(*windows.shape[:-1], -1) @ self.filters

    def pooled(self, text: str | None) -> np.ndarray:
        """Each filter's strongest response in the whole text."""
        edge = np.zeros(WIDTH - 1, dtype=np.uint8)
        data = np.concatenate([edge, np.frombuffer((text or "").encode(), dtype=np.uint8), edge])
        best = np.full(self.filters.shape[1], -np.inf, dtype=np.float32)
        flat = self.vectors[data].ravel()
        for start in range(0, len(data) - WIDTH + 1, CHUNK):
            # Chunks overlap by a filter's width less one, so no window is missed.
            chunk = flat[start * DEPTH:(start + CHUNK + WIDTH - 1) * DEPTH]
            windows = np.lib.stride_tricks.sliding_window_view(chunk, WIDTH * DEPTH)[::DEPTH]
            np.maximum(best, (np.ascontiguousarray(windows) @ self.filters).max(axis=0), out=best)
        return best

    def score(self, text: str | None) -> float:
        """Probability that the text is of good quality."""
        return float(_sigmoid(np.tanh(self.pooled(text)) @ self.weights + self.bias))


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class _Adam:
    def __init__(self, rate: float):
        self.rate, self.step, self.moments = rate, 0, {}

    def update(self, name: str, value: np.ndarray, gradient: np.ndarray) -> np.ndarray:
        m, v = self.moments.get(name, (0.0, 0.0))
        m, v = 0.9 * m + 0.1 * gradient, 0.999 * v + 0.001 * gradient ** 2
        self.moments[name] = m, v
        scale = self.rate * np.sqrt(1 - 0.999 ** self.step) / (1 - 0.9 ** self.step)
        return (value - scale * m / (np.sqrt(v) + 1e-8)).astype(np.float32)


def train(texts: list[str], labels: np.ndarray, epochs: int = 12, batch: int = 64, seed: int = 7) -> ByteNetwork:
    """Fit the network to texts labelled 1 (good) or 0; without texts it scores everything 0.5."""
    rng = np.random.default_rng(seed)
    net = ByteNetwork(rng.normal(0, 0.5, (256, DEPTH)).astype(np.float32),
                      rng.normal(0, (WIDTH * DEPTH) ** -0.5, (WIDTH * DEPTH, FILTERS)).astype(np.float32),
                      np.zeros(FILTERS, dtype=np.float32), 0.0)
    if not texts:
        return net
    labels = np.asarray(labels, dtype=np.float32)
    # Each class weighs the same, however rare it is.
    share = labels.mean()
    weight = np.where(labels == 1, 0.5 / max(share, 1e-3), 0.5 / max(1 - share, 1e-3)).astype(np.float32)
    net.weights = rng.normal(0, FILTERS ** -0.5, FILTERS).astype(np.float32)
    data = [np.frombuffer(t.encode(), dtype=np.uint8) for t in texts]
    adam = _Adam(0.005)
    for _ in range(epochs):
        order = rng.permutation(len(data))
        for at in range(0, len(order), batch):
            rows = order[at:at + batch]
            crops = np.zeros((len(rows), CROP + 2 * (WIDTH - 1)), dtype=np.uint8)
            for i, row in enumerate(rows):
                start = rng.integers(0, max(1, len(data[row]) - CROP + 1))
                part = data[row][start:start + CROP]
                crops[i, WIDTH - 1:WIDTH - 1 + len(part)] = part
            responses = net.responses(crops)
            top = responses.argmax(axis=1)
            h = np.tanh(np.take_along_axis(responses, top[:, None, :], axis=1)[:, 0])
            error = (_sigmoid(h @ net.weights + net.bias) - labels[rows]) * weight[rows] / len(rows)
            # Only the window where a filter responded most carries its gradient.
            pull = error[:, None] * net.weights[None, :] * (1 - h ** 2)
            seen = crops[np.arange(len(rows))[:, None, None], top[:, :, None] + np.arange(WIDTH)]
            inputs = net.vectors[seen].reshape(len(rows), FILTERS, -1)
            to_vectors = np.zeros_like(net.vectors)
            np.add.at(to_vectors, seen.ravel(), (pull[:, :, None] * net.filters.T[None]).reshape(-1, DEPTH))
            adam.step += 1
            net.filters = adam.update("filters", net.filters, np.einsum("bf,bfd->df", pull, inputs))
            net.vectors = adam.update("vectors", net.vectors, to_vectors)
            net.weights = adam.update("weights", net.weights, h.T @ error + 1e-4 * net.weights)
            net.bias = float(adam.update("bias", np.float32(net.bias), error.sum()))
    # Whole documents respond more strongly than crops: fit the last layer to them.
    h = np.stack([np.tanh(net.pooled(t)) for t in texts])
    adam = _Adam(0.02)
    for _ in range(1500):
        error = (_sigmoid(h @ net.weights + net.bias) - labels) * weight / len(labels)
        adam.step += 1
        net.weights = adam.update("weights", net.weights, h.T @ error + 1e-4 * net.weights)
        net.bias = float(adam.update("bias", np.float32(net.bias), error.sum()))
    return net


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training: a fixed fifth of all ids."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def train_on_sample(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ByteNetwork:
    """Train on up to ``sample_rows`` documents that ``labels`` (doc_id, quality) covers and that are not held out.

    The sample follows a hash of the ids. Documents with contradicting or null
    labels, or without text, are left out.
    """
    marked = (labels.filter(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
              .groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("quality").alias("other"))
              .filter("quality = other").select("doc_id", "quality"))
    chosen = marked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    skip = F.greatest(F.lit(0), F.floor((F.length("text") - SAMPLE_CHARS) / 2)).cast("int")
    # The chosen ids are few by construction, so they may be sent to every task.
    sample = (docs.select("doc_id", "text").filter(F.col("text").isNotNull()).join(F.broadcast(chosen), "doc_id")
              .select("doc_id", "quality", F.substring("text", skip + 1, F.lit(SAMPLE_CHARS)).alias("text")))
    sample = sample.toPandas().drop_duplicates("doc_id").sort_values("doc_id")
    return train(sample["text"].tolist(), sample["quality"].to_numpy())


def quality_score(network: ByteNetwork) -> callable:
    """The network as a column function from text to probability; null and empty texts get a score too."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([network.score(t.as_py()) for t in texts], pa.float64())
    return score


def classify_documents(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS,
                       threshold: float = THRESHOLD, out: str = "quality_score") -> DataFrame:
    """Every row of ``docs`` with its score in column ``out`` and, in ``<out>_good``, whether it reaches ``threshold``."""
    ship_package(docs.sparkSession)
    score = quality_score(train_on_sample(docs, labels, sample_rows))
    return docs.withColumn(out, score("text")).withColumn(f"{out}_good", F.col(out) >= threshold)


def document_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: whether it was held out of training, its score and the prediction."""
    scored = classify_documents(docs.select("doc_id", "text"), labels)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("quality_score").alias("score"),
                         F.col("quality_score_good").cast("int").alias("predicted"))
