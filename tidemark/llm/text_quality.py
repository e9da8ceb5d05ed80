"""A text quality score learned from labels.

Every text is reduced to a few statistics: lengths, shares of character
classes, repetition of words and lines. Random Fourier features of these
statistics approximate a Gaussian kernel; each partition sums its part of the
normal equations, and the ridge solution is found from the total. An
isotonic fit over a fixed grid of raw scores turns them into the share of
good texts at that score.

Rules for odd input: a null text counts as empty, and empty texts are scored
like all others; labels that are null or of unknown documents are ignored;
without any label the score is 0.5; rows that repeat a doc_id are scored each
on its own text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import ship_package
from tidemark.sources.tables import Tables

STATISTICS = (
    "log_chars", "log_words", "word_length", "letters", "capitals", "digits", "stops", "symbols", "non_ascii",
    "byte_entropy", "distinct_words", "repeated_words", "distinct_lines", "line_words",
)
GRID = 400  # steps of the calibration grid, which spans raw scores from -0.5 to 1.5

_CLASSES = {
    "letters": b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "stops": b".,;:'\"",
    "symbols": b"!#$%&*+/<=>?@\\^_`|~[]{}()-",
}
_MASKS = np.array([[b in chars for b in range(256)] for chars in _CLASSES.values()] + [[b > 127 for b in range(256)]])


def text_statistics(text: str | None) -> np.ndarray:
    """The statistics of one text, in the order of STATISTICS."""
    text = text or ""
    counts = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), np.uint8), minlength=256)
    size = max(1, counts.sum())
    words, lines = text.split(), text.split("\n")
    n = max(1, len(words))
    share = counts[counts > 0] / size
    return np.array(
        [
            np.log1p(len(text)),
            np.log1p(len(words)),
            min(50, len(text) / n),
            *(_MASKS @ counts / size),
            -(share * np.log(share)).sum(),
            len(set(words)) / n**0.8,
            sum(map(eq, words, words[1:])) / n,
            len(set(lines)) / len(lines),
            np.log1p(n / len(lines)),
        ]
    )


def _statistic_frames(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        yield pd.DataFrame({"doc_id": frame["doc_id"], "statistics": [text_statistics(t) for t in frame["text"]]})


def statistics(documents: DataFrame) -> DataFrame:
    """doc_id and the statistics of every text."""
    ship_package(documents.sparkSession)
    return documents.select("doc_id", "text").mapInPandas(_statistic_frames, "doc_id long, statistics array<double>")


class FourierMap:
    """Random Fourier features of standardised statistics, with a constant last."""

    def __init__(self, mean: np.ndarray, scale: np.ndarray, features: int, width: float, seed: int):
        rng = np.random.default_rng(seed)
        self.mean, self.scale = mean, scale
        self.directions = rng.normal(0, 1 / width, (len(mean), features))
        self.phases = rng.uniform(0, 2 * np.pi, features)

    def __call__(self, rows: pd.Series) -> np.ndarray:
        x = np.clip((np.stack(rows.to_numpy()) - self.mean) / self.scale, -8, 8)
        waves = np.cos(x @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.column_stack([waves, np.ones(len(x))])


def _equation_frames(frames: Iterable[pd.DataFrame], features: FourierMap) -> Iterator[pd.DataFrame]:
    """The upper triangle of the partition's sum of outer products of (features, label)."""
    total = 0
    for frame in frames:
        if len(frame):
            z = np.column_stack([features(frame["statistics"]), frame["label"]])
            total = total + z.T @ z
    if isinstance(total, np.ndarray):
        i, j = np.triu_indices(len(total))
        yield pd.DataFrame({"i": i, "j": j, "value": total[i, j]})


class QualityModel:
    """A fitted score: raw ridge scores and their calibration."""

    def __init__(self, features: FourierMap | None, weights: np.ndarray | None):
        self.features, self.weights = features, weights
        self.steps = np.full(GRID, 0.5)

    def cells(self, rows: pd.Series) -> np.ndarray:
        raw = self.features(rows) @ self.weights
        return np.clip((raw + 0.5) / 2 * GRID, 0, GRID - 1).astype(int)

    def score(self, rows: pd.Series) -> np.ndarray:
        return self.steps[self.cells(rows)] if self.features else np.full(len(rows), 0.5)


def isotonic(good: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Non-decreasing shares of good rows per cell; cells without rows are filled between their neighbours."""
    used = np.flatnonzero(total)
    pools: list[list[float]] = []  # good, total, cells
    for i in used:
        pools.append([good[i], total[i], 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    fitted = np.repeat([g / t for g, t, _ in pools], [int(n) for *_, n in pools])
    return np.interp(np.arange(len(total)), used, fitted)


def _cell_frames(frames: Iterable[pd.DataFrame], model: QualityModel) -> Iterator[pd.DataFrame]:
    for frame in frames:
        if len(frame):
            yield pd.DataFrame({"cell": model.cells(frame["statistics"]), "label": frame["label"]})


def fit(
    labelled: DataFrame, features: int = 160, width: float = 4.0, ridge: float = 1e-3, seed: int = 11
) -> QualityModel:
    """A model from rows of statistics and label (0 or 1).

    Only sums reach the driver: two moments per statistic, the normal
    equations of `features` + 1 unknowns, and the counts of the grid.
    """
    count = len(STATISTICS)
    moments = labelled.select(
        F.count("*"),
        *[F.avg(F.get("statistics", F.lit(i))) for i in range(count)],
        *[F.stddev_pop(F.get("statistics", F.lit(i))) for i in range(count)],
    ).first()
    if not moments[0]:
        return QualityModel(None, None)
    mean, scale = np.array(moments[1 : count + 1]), np.array(moments[count + 1 :])
    mapped = FourierMap(mean, np.where(scale > 1e-9, scale, 1.0), features, width, seed)
    sums = (
        labelled.mapInPandas(partial(_equation_frames, features=mapped), "i int, j int, value double")
        .groupBy("i", "j")
        .agg(F.sum("value").alias("value"))
        .toPandas()
    )
    full = np.zeros((features + 2, features + 2))
    full[sums["i"], sums["j"]] = full[sums["j"], sums["i"]] = sums["value"]
    left, right = full[:-1, :-1], full[:-1, -1]
    model = QualityModel(mapped, np.linalg.solve(left + ridge * moments[0] / features * np.eye(len(left)), right))
    cells = (
        labelled.mapInPandas(partial(_cell_frames, model=model), "cell int, label double")
        .groupBy("cell")
        .agg(F.sum("label").alias("good"), F.count("*").alias("total"))
        .toPandas()
    )
    good, total = np.zeros(GRID), np.zeros(GRID)
    good[cells["cell"]], total[cells["cell"]] = cells["good"], cells["total"]
    model.steps = isotonic(good, total)
    return model


def _score_frames(frames: Iterable[pd.DataFrame], model: QualityModel) -> Iterator[pd.DataFrame]:
    for frame in frames:
        if len(frame):
            yield pd.DataFrame({"doc_id": frame["doc_id"], "score": model.score(frame["statistics"])})


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, chosen by id, whose labels are kept for testing."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def quality_scores(documents: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from `threshold` on) of every document.

    `labels` has doc_id and quality (1 good, 0 bad); held-out labels are not read.
    """
    known = statistics(documents).checkpoint()
    labelled = known.join(
        labels.where("quality is not null").select("doc_id", F.col("quality").cast("double").alias("label")), "doc_id"
    ).where(~held_out(F.col("doc_id")))
    model = fit(labelled.select("statistics", "label"))
    return known.mapInPandas(partial(_score_frames, model=model), "doc_id long, score double").select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )


def quality_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, from the labels of four fifths of the labelled ones."""
    tables = Tables(spark, tables_dir)
    return quality_scores(tables.table("documents"), tables.table("labels"))
