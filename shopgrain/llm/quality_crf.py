"""Document quality from a linear-chain conditional random field over lines.

Each line of a text is good or bad. A line's evidence is a few shape figures of its own and of the
lines before and after it; a transition score ties neighbours together. Forward-backward gives
each line's probability of being good, and their mean, weighted by line length, is turned into the
document's score by a logistic curve. Weights are learnt from labelled documents, whose lines all
carry the document's label.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package
from .words import find_words, over_texts, text_bytes

#: At most this many labelled documents, taken in hash order, fit the model ...
MAX_DOCUMENTS = 4000
#: ... and of each at most this many consecutive lines, from a place chosen by its hash.
MAX_LINES = 200
SHAPES = 9


@dataclass
class Lines:
    shape: np.ndarray   # one row of figures per line
    weight: np.ndarray  # bytes of each line, plus one
    first: np.ndarray   # index of each text's first line; one more entry than texts


@dataclass
class Model:
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    moves: np.ndarray   # 2 x 2 transition scores
    slope: float
    offset: float


def read_lines(data: np.ndarray, at: np.ndarray) -> Lines:
    """Cut texts into lines and measure them; an empty text is one empty line."""
    breaks = np.flatnonzero(data == 10) + 1
    start = np.sort(np.concatenate([at[:-1], breaks]), kind="stable")
    first = np.concatenate([[0], np.cumsum(1 + np.diff(np.searchsorted(breaks, at, side="right")))])
    # A break that ends a text begins no line of the next one, but an empty last line of its own.
    length = np.diff(np.concatenate([start, [len(data)]]))
    words = find_words(data, at)
    line = np.searchsorted(start, words.start, side="right") - 1
    n = np.maximum(np.bincount(line, minlength=len(start)), 1)
    same = np.zeros(len(line), bool)
    same[1:] = (words.hash[1:] == words.hash[:-1]) & (line[1:] == line[:-1])

    def per_line(kind):
        total = np.concatenate([[0], np.cumsum(kind[data], dtype=np.int64)])
        return total[start + length] - total[start]
    letters, upper, digits, marks = (per_line(k) for k in CLASSES)
    size = np.maximum(length, 1)
    shape = np.stack([
        np.log1p(length), np.log1p(np.bincount(line, minlength=len(start))), size / n,
        np.bincount(line, same, len(start)) / n, upper / np.maximum(letters, 1),
        digits / size, marks / n, np.minimum(marks / n, 1), length == 0], axis=1)
    return Lines(shape, length + 1.0, first)


def _classes() -> np.ndarray:
    byte = np.arange(256)
    upper = (byte >= 65) & (byte <= 90)
    letters = upper | ((byte >= 97) & (byte <= 122)) | (byte >= 128)
    digits = (byte >= 48) & (byte <= 57)
    return np.stack([letters, upper, digits, (byte > 32) & (byte < 127) & ~letters & ~digits]).astype(np.uint8)


CLASSES = _classes()


def with_neighbours(shape: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Each line's figures, those of the line before and after (0 at the ends), and a constant."""
    before, after = np.zeros_like(shape), np.zeros_like(shape)
    before[1:], after[:-1] = shape[:-1], shape[1:]
    before[first[:-1]] = 0
    after[first[1:] - 1] = 0
    return np.concatenate([shape, before, after, np.ones((len(shape), 1))], axis=1)


def _chain(steps: np.ndarray, longest: int) -> np.ndarray:
    """Running products of 2 x 2 matrices, by doubling; correct over the last ``longest`` steps.

    Lines are the last axis, so that every operation runs over long stretches of memory.
    """
    out, stride = steps.copy(), 1
    while stride < min(longest, out.shape[2]):
        a, b = out[:, :, :-stride], out[:, :, stride:]
        tail = a[:, :1] * b[:1] + a[:, 1:] * b[1:]
        out[:, :, stride:] = tail / tail.max(axis=(0, 1))
        stride *= 2
    return out


def line_marginals(score: np.ndarray, moves: np.ndarray, first: np.ndarray):
    """Probability that each line is good, and (2 x 2 x lines) of each pair of states with the line before.

    The first line of a text has a step matrix with equal rows, which forgets all that came
    before it, so one run over all lines serves every text in it.
    """
    node = np.stack([np.zeros_like(score), score])
    node = np.exp(node - node.max(axis=0))
    steps = node[None] * np.exp(moves)[:, :, None]
    steps[:, :, first[:-1]] = node[None, :, first[:-1]]
    longest = int(np.diff(first).max(initial=1)) + 1
    forward = _chain(steps, longest)[0]
    back = _chain(steps[:, :, ::-1].transpose(1, 0, 2), longest)[:, :, ::-1].transpose(1, 0, 2)
    backward = np.ones_like(forward)
    backward[:, :-1] = back[:, :, 1:].sum(axis=1)
    backward /= backward.max(axis=0)
    both = forward * backward
    good = both[1] / both.sum(axis=0)
    pairs = np.zeros_like(steps)
    pairs[:, :, 1:] = forward[:, None, :-1] * steps[:, :, 1:] * backward[None, :, 1:]
    pairs[:, :, first[:-1]] = 0
    pairs /= np.maximum(pairs.sum(axis=(0, 1)), 1e-300)
    return good, pairs


def fit(lines: Lines, label: np.ndarray, rounds: int = 200) -> Model:
    """Maximise the chains' likelihood by gradient steps, then fit the curve from line to text."""
    mean, scale = lines.shape.mean(axis=0), lines.shape.std(axis=0) + 1e-6
    x = with_neighbours((lines.shape - mean) / scale, lines.first)
    counts = np.diff(lines.first)
    y = np.repeat(label, counts).astype(float)
    # Every text counts alike, and both labels do, however long or rare they are.
    share = np.where(label == 1, 0.5 / max(label.sum(), 1), 0.5 / max((1 - label).sum(), 1))
    weight = np.repeat(share / counts, counts)
    inner = np.ones(len(y), bool)
    inner[lines.first[:-1]] = False
    seen = np.zeros((2, 2, len(y)))
    seen[y.astype(int), y.astype(int), np.arange(len(y))] = inner
    theta, speed, size = np.zeros(x.shape[1] + 4), 0.0, 0.0
    for k in range(1, rounds + 1):
        good, pairs = line_marginals(x @ theta[:-4], theta[-4:].reshape(2, 2), lines.first)
        slope = np.concatenate([x.T @ (weight * (y - good)),
                                ((seen - pairs) @ weight).ravel()]) - 1e-3 * theta
        speed, size = 0.9 * speed + 0.1 * slope, 0.99 * size + 0.01 * slope ** 2
        theta = theta + 0.1 * (speed / (1 - 0.9 ** k)) / (np.sqrt(size / (1 - 0.99 ** k)) + 1e-8)
    model = Model(mean, scale, theta[:-4], theta[-4:].reshape(2, 2), 1.0, 0.0)
    z = text_evidence(lines, model)
    a, b = 1.0, 0.0
    for _ in range(50):  # Newton steps with a small penalty
        p = 1 / (1 + np.exp(-(a * z + b)))
        gap, v = label - p, p * (1 - p) + 1e-9
        hessian = np.array([[v @ z ** 2 + 1e-2, v @ z], [v @ z, v.sum() + 1e-2]])
        step = np.linalg.solve(hessian, [gap @ z - 1e-2 * (a - 1), gap.sum() - 1e-2 * b])
        a, b = a + np.clip(step[0], -1, 1), b + np.clip(step[1], -1, 1)
    model.slope, model.offset = max(float(a), 1e-3), float(b)
    return model


def text_evidence(lines: Lines, model: Model) -> np.ndarray:
    """Log odds of the length-weighted mean probability of a text's lines."""
    x = with_neighbours((lines.shape - model.mean) / model.scale, lines.first)
    good, _ = line_marginals(x @ model.weights, model.moves, lines.first)
    p = np.add.reduceat(good * lines.weight, lines.first[:-1]) / np.add.reduceat(lines.weight, lines.first[:-1])
    p = np.clip(p, 1e-4, 1 - 1e-4)
    return np.log(p / (1 - p))


def train_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality") -> Model:
    """Fit the model on labelled documents; labels other than 0 and 1 are ignored.

    Without labelled documents of both kinds the model scores every text 0.5.
    """
    ship_package(docs.sparkSession)
    chosen = (labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
              .groupBy(F.col(id_col).alias("id")).agg(F.min(label_col).cast("int").alias("label"))
              .orderBy(F.xxhash64("id"), "id").limit(MAX_DOCUMENTS))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def measure(batch):
        lines = read_lines(*text_bytes(batch.column("text")))
        kept = []
        for i, (a, b) in enumerate(zip(lines.first[:-1], lines.first[1:])):
            a += (batch.column("id")[i].as_py() * 7919) % max(b - a - MAX_LINES + 1, 1)
            b = min(b, a + MAX_LINES)
            kept.append((lines.shape[a:b].astype(np.float32).tobytes(), lines.weight[a:b].tobytes()))
        return pa.record_batch([batch.column("label"), pa.array([k[0] for k in kept], pa.binary()),
                                pa.array([k[1] for k in kept], pa.binary())], names=["label", "shape", "weight"])
    rows = (texts.join(F.broadcast(chosen), "id")  # at most MAX_DOCUMENTS rows
            .mapInArrow(over_texts(measure), "label int, shape binary, weight binary")
            .orderBy("label", "shape", "weight").collect())
    label = np.array([r.label for r in rows])
    if len(set(label.tolist())) < 2:
        return Model(np.zeros(SHAPES), np.ones(SHAPES), np.zeros(3 * SHAPES + 1), np.zeros((2, 2)), 1.0, 0.0)
    shapes = [np.frombuffer(r["shape"], np.float32).reshape(-1, SHAPES).astype(float) for r in rows]
    first = np.concatenate([[0], np.cumsum([len(s) for s in shapes])])
    weight = np.concatenate([np.frombuffer(r["weight"]) for r in rows])
    return fit(Lines(np.concatenate(shapes), weight, first), label)


def text_scores(column: pa.Array, model: Model) -> np.ndarray:
    z = text_evidence(read_lines(*text_bytes(column)), model)
    return 1 / (1 + np.exp(-(model.slope * z + model.offset)))


def keep_good(docs: DataFrame, model: Model, text_col: str = "text", threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``threshold``, as they are."""
    ship_package(docs.sparkSession)

    def keep(batch):
        return batch.filter(pa.array(text_scores(batch.column(text_col), model) >= threshold))
    return docs.mapInArrow(over_texts(keep, text_col), docs.schema)


def score_quality(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text",
                  threshold: float = 0.3) -> DataFrame:
    """``docs`` ids with ``score`` (0 to 1, higher is better) and ``predicted`` (1 from ``threshold``).

    Null texts count as empty; both are scored as one empty line. Repeated rows are scored alike,
    and further columns are ignored.
    """
    ship_package(docs.sparkSession)

    def score(batch):
        p = text_scores(batch.column("text"), model)
        return pa.record_batch([batch.column("id"), pa.array(p), pa.array((p >= threshold).astype(np.int32))],
                               names=["id", "score", "predicted"])
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(over_texts(score), "id long, score double, predicted int")
            .withColumnRenamed("id", id_col))
