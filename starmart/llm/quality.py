"""Document quality by ordinal regression on graded ratings.

One weight for each hashed letter triple gives a document one score; ordered
thresholds on that score separate the grades.  The model gives the chance of every
grade, and with it the expected grade and the chance of reaching a given one.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import toxicity
from starmart.llm.rows import read_table, whole_text
from starmart.llm.toxicity import held_out, training_rows
from starmart.session import ship_with_tasks

#: Slots that letter triples are hashed to.
SLOTS = 4096
#: Bound of the labelled rows that the model is fitted on.
TRAINING_ROWS = 6_000
#: Grades: 0 junk, 1 readable but toxic, 2 good.  Selection asks for grade 1 or more.
SELECTED_GRADE, SELECTED_CHANCE = 1, 0.5


class Model(NamedTuple):
    weights: np.ndarray
    thresholds: np.ndarray


def describe(text: str) -> np.ndarray:
    """Square roots of the shares of a text's hashed byte triples; zeros for the empty text."""
    data = np.frombuffer(b"  " + text.encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    triple = data[:-2] | data[1:-1] << np.uint32(8) | data[2:] << np.uint32(16)
    counts = np.bincount(triple * np.uint32(2654435761) >> np.uint32(20), minlength=SLOTS)
    return np.sqrt(counts / max(1, len(triple))).astype(np.float32)


def reach(score: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """For each score the chances of grade 1 or more, 2 or more, and so on."""
    return 1 / (1 + np.exp(np.clip(thresholds[None, :] - score[:, None], -50, 50)))


def fit(x: np.ndarray, grade: np.ndarray, steps: int = 400, rate: float = 0.1, penalty: float = 1e-4) -> Model:
    """Weights and ordered thresholds of greatest likelihood, by gradient steps with momentum.

    Gaps between thresholds are exponentials, so their order can't break.
    """
    n, top = len(x), int(grade.max())
    shares = np.array([(grade >= k).mean() for k in range(1, top + 1)]).clip(1e-3, 1 - 1e-3)
    start = np.maximum.accumulate(-np.log(shares / (1 - shares)) + 0.05 * np.arange(top))
    free = np.concatenate([np.zeros(x.shape[1]), start[:1], np.log(np.diff(start).clip(1e-3))])
    first, second = np.zeros_like(free), np.zeros_like(free)
    row = np.arange(n)
    for step in range(1, steps + 1):
        weights, gaps = free[: x.shape[1]], np.exp(free[x.shape[1] + 1 :])
        thresholds = free[x.shape[1]] + np.append(0, np.cumsum(gaps))
        above = np.column_stack([np.ones(n), reach(x @ weights.astype(np.float32), thresholds), np.zeros(n)])
        low, high = above[row, grade], above[row, grade + 1]
        chance = (low - high).clip(1e-9)
        slope_low, slope_high = low * (1 - low) / chance, high * (1 - high) / chance
        by_score = (slope_low - slope_high) / n
        by_threshold = np.array([((grade == k) * slope_high - (grade == k + 1) * slope_low).sum() / n for k in range(top)])
        up = np.concatenate([x.T @ by_score.astype(np.float32) - penalty * weights, [by_threshold.sum()], np.cumsum(by_threshold[::-1])[::-1][1:] * gaps])
        first, second = 0.9 * first + 0.1 * up, 0.999 * second + 0.001 * up**2
        free = free + rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    gaps = np.exp(free[x.shape[1] + 1 :])
    return Model(free[: x.shape[1]].astype(np.float32), free[x.shape[1]] + np.append(0, np.cumsum(gaps)))


def train(docs: DataFrame, grades: DataFrame) -> Model:
    """Fit on at most ``TRAINING_ROWS`` rows of ``grades`` (doc_id, grade from 0) that are not held out.

    Without two different grades to learn from, every document has an even chance.
    """

    def features(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"x": [describe(t).tobytes() for t in frame["text"]], "grade": frame["label"].astype("int32")})

    table = training_rows(docs, grades, "grade", TRAINING_ROWS).mapInPandas(features, "x binary, grade int").toArrow()
    grade = table["grade"].to_numpy()
    if len(np.unique(grade)) < 2:
        return Model(np.zeros(SLOTS, np.float32), np.zeros(1))
    return fit(np.frombuffer(b"".join(table["x"].to_pylist()), np.float32).reshape(-1, SLOTS), grade)


def grade_documents(docs: DataFrame, grades: DataFrame) -> DataFrame:
    """Rows (doc_id, held_out, expected_grade, chance, kept), one for each row of ``docs``.

    ``chance`` is that of grade ``SELECTED_GRADE`` or more; ``kept`` says whether it
    reaches ``SELECTED_CHANCE``.  Texts are read whole, NULL as empty.
    """
    ship_with_tasks(toxicity.__name__)
    ship_with_tasks(__name__)
    model = train(docs, grades)

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            scores = np.array([describe(t) @ model.weights for t in frame["text"]], np.float64)
            above = reach(scores, model.thresholds)
            yield frame[["doc_id", "held_out"]].assign(expected_grade=above.sum(axis=1), chance=above[:, SELECTED_GRADE - 1])

    rows = docs.select("doc_id", held_out().alias("held_out"), whole_text().alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = rows.mapInPandas(score, f"doc_id {kind}, held_out boolean, expected_grade double, chance double")
    return scored.withColumn("kept", F.col("chance") >= SELECTED_CHANCE)


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """The expected grade of each document and whether it is good enough to keep."""
    labels = read_table(spark, folder, "labels")
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("quality") == 1, 2)
    return grade_documents(read_table(spark, folder, "documents"), labels.select("doc_id", grade.alias("grade")))
