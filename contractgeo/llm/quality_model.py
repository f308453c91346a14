"""Quality classifier: a kernel model on statistics of a text, with calibrated scores."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contractgeo.session import materialize

STATISTICS = ["words", "word_bytes", "upper", "digits", "symbols", "exclaim", "other_marks", "non_ascii", "lines",
              "distinct_words", "distinct_pairs", "distinct_lines"]
# Random cosine features, the width of the Gaussian kernel in standard deviations, and the ridge per row.
FEATURES = 192
WIDTH = 3.0
RIDGE = 1e-3
# Raw scores are counted in bins of this size before calibration, which bounds what the driver sees.
BIN = 1 / 256
SEED = 17

_CLASSES = np.zeros(256, np.int64)
for _name, _chars in {1: b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", 2: b"0123456789", 3: b"#*$%&|<>", 4: b"!", 5: b"\"'(),-./:;=?@[]\\^_`{}~+",
                      6: bytes(range(128, 256))}.items():
    _CLASSES[list(_chars)] = _name


def statistics(text: str | None) -> list[float]:
    """The ``STATISTICS`` of one whole text; all zero for null texts and texts without words."""
    raw = (text or "").encode("utf-8", "replace")
    words = raw.split()
    if not words:
        return [0.0] * len(STATISTICS)
    count = len(words)
    kinds = np.bincount(_CLASSES, np.bincount(np.frombuffer(raw, np.uint8), minlength=256), 7)
    size = sum(map(len, words))
    lines = [x for x in raw.split(b"\n") if x]
    return [
        np.log1p(count), min(size / count, 50.0), *(kinds[1:] / size), np.log1p(len(lines)) / np.log1p(count),
        len(set(words)) / count ** 0.75, len(set(zip(words, words[1:]))) / max(1, count - 1), len(set(lines)) / len(lines)]


def text_statistics(text: Column) -> Column:
    """``STATISTICS`` of a text column as ``array<double>``."""

    @F.arrow_udf("array<double>")
    def measure(texts: pa.Array) -> pa.Array:
        return pa.array([statistics(x.as_py()) for x in texts], pa.list_(pa.float64()))

    return measure(text)


@dataclass
class QualityModel:
    """Scaling of the statistics, random features, ridge weights and calibration curve."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray | None = None
    raw: np.ndarray | None = None
    calibrated: np.ndarray | None = None

    def __post_init__(self) -> None:
        random = np.random.default_rng(SEED)
        self.directions = random.normal(0, 1 / WIDTH, (len(self.mean), FEATURES))
        self.phases = random.uniform(0, 2 * np.pi, FEATURES)

    def features(self, rows: np.ndarray) -> np.ndarray:
        """Cosines whose inner products approximate the Gaussian kernel, and a constant."""
        scaled = np.clip((rows - self.mean) / self.scale, -5, 5)
        waves = np.cos(scaled @ self.directions + self.phases) * np.sqrt(2 / FEATURES)
        return np.hstack([waves, np.ones((len(rows), 1))])

    def raw_score(self, rows: np.ndarray) -> np.ndarray:
        return self.features(rows) @ self.weights

    def score(self, rows: np.ndarray) -> np.ndarray:
        return np.interp(self.raw_score(rows), self.raw, self.calibrated)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _apply(function, column: str) -> Column:
    @F.arrow_udf("double")
    def apply(rows: pa.Array) -> pa.Array:
        return pa.array(function(_matrix(rows)) if len(rows) else [], pa.float64())

    return apply(F.col(column))


def _normal_equations(train: DataFrame, model: QualityModel) -> tuple[np.ndarray, np.ndarray]:
    """Feature products and feature-label products, summed per partition and then by cell."""
    size = FEATURES + 2

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            if batch.num_rows:
                rows = np.hstack([model.features(_matrix(batch.column(0))), batch.column(1).to_numpy().reshape(-1, 1)])
                total += rows.T @ rows
        if total.any():
            yield pa.record_batch([pa.array(np.arange(size * size)), pa.array(total.reshape(-1))], ["cell", "value"])

    cells = train.select("statistics", F.col("label").cast("double")).mapInArrow(sums, "cell long, value double")
    total = np.zeros(size * size)
    for cell, value in cells.groupBy("cell").agg(F.sum("value")).collect():
        total[cell] = value
    total = total.reshape(size, size)
    return total[:-1, :-1], total[:-1, -1]


def isotonic(raw: np.ndarray, labels: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best non-decreasing fit of mean labels over sorted raw scores, as points to interpolate."""
    blocks: list[list[float]] = []
    for x, y, n in zip(raw, labels, counts):
        blocks.append([x * n, y * n, n])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    return np.array([b[0] / b[2] for b in blocks]), np.array([b[1] / b[2] for b in blocks])


def fit(labelled: DataFrame) -> QualityModel | None:
    """Fit on rows of ``statistics, label, calibrate``; ``None`` without rows to fit on.

    Rows with ``calibrate`` shape only the calibration curve. All labelled rows count: what the
    driver sees are sums of a fixed number of cells and bins.
    """
    train = labelled.where("not calibrate")
    moments = train.select(F.posexplode("statistics").alias("k", "x")).groupBy("k").agg(
        F.avg("x"), F.stddev_pop("x")).orderBy("k").collect()
    if not moments:
        return None
    model = QualityModel(np.array([m[1] for m in moments]), np.array([max(m[2], 1e-6) for m in moments]))
    products, targets = _normal_equations(train, model)
    ridge = RIDGE * products[-1, -1] * np.eye(len(products))
    model.weights = np.linalg.solve(products + ridge / FEATURES, targets)
    raw = F.round(_apply(model.raw_score, "statistics") / BIN)
    bins = labelled.where("calibrate").withColumn("bin", raw).groupBy("bin").agg(
        F.avg("label"), F.count("*")).orderBy("bin").collect() or [(0, 0.0, 1), (1 / BIN, 1.0, 1)]
    points = np.array([tuple(b) for b in bins], float)
    model.raw, model.calibrated = isotonic(points[:, 0] * BIN, points[:, 1], points[:, 2])
    return model


def score_quality(docs: DataFrame, labels: DataFrame, held_out: Column, calibrate: Column, id_col: str = "doc_id",
                  text_col: str = "text", label_col: str = "quality") -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs``.

    ``score`` is the calibrated chance of label 1. Labels of ids for which ``held_out`` holds are
    never read; those for which ``calibrate`` holds only shape the calibration. Both are conditions
    on ``doc_id``. Rows without a label, or with a null one, are scored only; a document with
    repeated labels counts once for each. Null and empty texts get the score of an empty text;
    without any label to learn from, all scores are 0.5. Other columns play no part.
    """
    rows = materialize(docs.select(F.col(id_col).alias("doc_id"), text_statistics(F.col(text_col)).alias("statistics")),
                       "text-statistics")
    known = labels.select(F.col(id_col).alias("doc_id"), F.col(label_col).alias("label")).dropna()
    known = known.where(~held_out).withColumn("calibrate", calibrate)
    model = fit(materialize(rows.join(known, "doc_id").drop("doc_id"), "labelled"))
    score = F.lit(0.5) if model is None else _apply(model.score, "statistics")
    scored = rows.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
