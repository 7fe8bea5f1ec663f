"""Quality classifier from two compression dictionaries.

One zstandard dictionary is trained on texts labelled good and one on texts
labelled bad. A text that resembles the good ones compresses better with the
good dictionary; the difference of the two compressed sizes, divided by their
sum, is the raw score. A logistic curve fitted on labelled texts outside the
dictionary sample turns it into the probability of a good text.

Texts are compressed whole, in pieces of ``PIECE`` bytes: within a long piece
the text's own repetitions would hide what the dictionaries know.

Training reads at most ``rows`` labelled documents of each class (default:
``SAMPLE_ROWS``), chosen by the hash of their ids, with their whole texts. The
classes weigh in the curve as they do among all labels. Everything else, scoring
included, covers every row. The model (two dictionaries of ``DICT_BYTES`` and
two numbers) is of fixed size and travels with the tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_ROWS = 3000
DICT_BYTES = 32 << 10
LEVEL = 3
PIECE = 500


@dataclass(frozen=True)
class CompressionModel:
    """Dictionaries of the bad and the good texts and the logistic curve."""

    bad: bytes
    good: bytes
    slope: float
    intercept: float


def _dictionary(texts: list[bytes]) -> bytes:
    pieces = [t[i:i + 2000] for t in texts for i in range(0, len(t), 2000)]
    try:
        return zstandard.train_dictionary(DICT_BYTES, pieces).as_bytes()
    except zstandard.ZstdError:  # too few texts to train on: use them as they are
        return b"\n".join(texts)[:DICT_BYTES]


def _compressor(content: bytes) -> zstandard.ZstdCompressor | None:
    options = {"level": LEVEL, "write_content_size": False, "write_checksum": False,
               "write_dict_id": False}
    if len(content) < 8:
        return zstandard.ZstdCompressor(**options)
    dictionary = zstandard.ZstdCompressionDict(content)
    dictionary.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=dictionary, **options)


def size_difference(text: str | None, bad: zstandard.ZstdCompressor,
                    good: zstandard.ZstdCompressor) -> float:
    """(bad size - good size) / (bad size + good size) of one whole text."""
    data = (text or "").encode()
    with_bad = with_good = 0
    for i in range(0, max(1, len(data)), PIECE):
        piece = data[i:i + PIECE]
        with_bad += len(bad.compress(piece))
        with_good += len(good.compress(piece))
    return (with_bad - with_good) / (with_bad + with_good)


def _fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and intercept by Newton's method with a little ridge."""
    scale = float(np.std(x)) or 1.0
    design = np.column_stack([x / scale, np.ones_like(x)])
    beta, ridge = np.zeros(2), np.diag([1e-2, 1e-6])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        hessian = (design * (weight * p * (1 - p))[:, None]).T @ design + ridge
        step = np.linalg.solve(hessian, design.T @ (weight * (y - p)) - ridge @ beta)
        beta += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-9:
            break
    return float(beta[0]) / scale, float(beta[1])


def train(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> CompressionModel:
    """The model of ``docs`` (doc_id, text) with ``labels`` (doc_id, label 0 or 1).

    The sample is drawn from the labels alone, and only its texts are fetched. Rows
    with a NULL text, id or label are not used; of texts with the same id the lowest is.
    Alternating texts of the hash-ordered sample build the dictionaries and fit
    the curve. Without labelled texts of both classes every score is the share
    of good labels, or 0.5.
    """
    marks = labels.select("doc_id", F.col("label").cast("int").alias("label")).where(
        F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
    order = F.xxhash64("doc_id"), F.col("doc_id")
    drawn = [marks.where(F.col("label") == value).distinct().orderBy(*order).limit(rows) for value in (0, 1)]
    # At most twice ``rows`` ids go to the tasks and as many texts come back.
    found = (docs.select("doc_id", "text").where(F.col("text").isNotNull())
                 .join(F.broadcast(drawn[0].unionByName(drawn[1])), "doc_id")
                 .groupBy("doc_id", "label").agg(F.min("text").alias("text"))
                 .orderBy(*order).collect())
    sample = {value: list(dict.fromkeys(r["text"].encode() for r in found if r["label"] == value))
              for value in (0, 1)}
    if not (sample[0] and sample[1]):
        share = 0.99 if sample[1] else 0.01 if sample[0] else 0.5
        return CompressionModel(b"", b"", 0.0, math.log(share / (1 - share)))
    bad, good = _dictionary(sample[0][::2]), _dictionary(sample[1][::2])
    engines = _compressor(bad), _compressor(good)
    held = [(t, value) for value in (0, 1) for t in sample[value][1::2] or sample[value]]
    x = np.array([size_difference(t.decode(), *engines) for t, _ in held])
    y = np.array([float(value) for _, value in held])
    labelled = dict(marks.groupBy("label").count().collect())
    share = np.array([labelled[0], labelled[1]]) / [np.sum(y == 0), np.sum(y == 1)]
    slope, intercept = _fit_logistic(x, y, share[y.astype(int)] / share.max())
    return CompressionModel(bad, good, slope, intercept)


def quality_score(text: Column, model: CompressionModel) -> Column:
    """Probability that a text is good; NULL counts as empty."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        engines = _compressor(model.bad), _compressor(model.good)
        for texts in batches:
            x = np.array([size_difference(t, *engines) for t in texts], dtype=float)
            yield pd.Series(1 / (1 + np.exp(-np.clip(model.slope * x + model.intercept, -30, 30))))

    return score(text)
