"""Text quality from compressed sizes.

Two zstandard dictionaries are built, one from good and one from bad labelled
texts. A text that resembles the good ones compresses better with the good
dictionary. The difference of the two compressed sizes, divided by their sum,
is turned into a probability by a logistic curve, fitted on labelled texts
that were not used for the dictionaries.

Texts are compressed in blocks, because a long text soon serves as its own
dictionary; every block of the whole text counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 512
DICTIONARY_BYTES = 64 * 1024
LEVEL = 3
#: Bounds of the sample that the model is fitted on: labelled texts of each
#: label, and characters of a text that may be among them.
TEXTS_PER_LABEL = 1500
LONGEST_SAMPLE = 100_000


@dataclass(frozen=True)
class QualityModel:
    good: bytes
    bad: bytes
    slope: float
    offset: float

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        return [_compressor(zstandard.ZstdCompressionDict(d)) for d in (self.good, self.bad)]


def _compressor(words: zstandard.ZstdCompressionDict) -> zstandard.ZstdCompressor:
    words.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=words, write_checksum=False, write_content_size=False, write_dict_id=False)


def _blocks(text: str | None) -> list[bytes]:
    raw = (text or "").encode("utf-8", "surrogatepass")
    return [raw[i : i + BLOCK_BYTES] for i in range(0, len(raw), BLOCK_BYTES)]


def size_difference(text: str | None, good: zstandard.ZstdCompressor, bad: zstandard.ZstdCompressor) -> float:
    """From -1 to 1: positive if the good dictionary fits better; 0 without text."""
    blocks = _blocks(text)
    a, b = (sum(len(c.compress(x)) for x in blocks) for c in (good, bad))
    return (b - a) / (a + b) if blocks else 0.0


def fit(texts: list[str], labels: list[int]) -> QualityModel:
    """Model from labelled texts (1 good, 0 bad), every second one for the
    dictionaries and the others for the curve. Too few texts of a label for a
    dictionary leave that dictionary raw: the joined texts themselves."""

    def dictionary(label: int) -> bytes:
        own = [x for t, y in list(zip(texts, labels, strict=True))[::2] if y == label for x in _blocks(t)]
        try:
            return zstandard.train_dictionary(DICTIONARY_BYTES, own).as_bytes()
        except (zstandard.ZstdError, ValueError):
            return b"".join(own)[-DICTIONARY_BYTES:] or b"\n" * 8

    plain = QualityModel(dictionary(1), dictionary(0), 1.0, 0.0)
    good, bad = plain.compressors()
    rest = list(zip(texts, labels, strict=True))[1::2]
    x = np.array([size_difference(t, good, bad) for t, _ in rest])
    y = np.array([label for _, label in rest], dtype=float)
    if len(set(y)) < 2:
        return QualityModel(plain.good, plain.bad, 10.0, 0.0)
    # Logistic curve by Newton steps; a slight pull to 0 keeps the slope
    # finite where the labels are separated perfectly.
    scale = x.std() or 1.0
    design, beta = np.column_stack([x / scale, np.ones_like(x)]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-design @ beta))
        pull = np.array([0.1, 1e-6])
        step = np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + np.diag(pull), design.T @ (y - p) - pull * beta)
        beta += np.clip(step, -2, 2)
    return QualityModel(plain.good, plain.bad, float(max(beta[0], 0.0) / scale), float(beta[1]))


def fit_on(docs: DataFrame, labels: DataFrame, usable: Column, label_column: str = "quality", texts_per_label: int = TEXTS_PER_LABEL) -> QualityModel:
    """Model from the rows of ``docs`` (doc_id, text) that ``labels`` (doc_id,
    label) marks 0 or 1 and whose doc_id is ``usable``. The same tables give
    the same sample."""
    own = labels.select("doc_id", F.col(label_column).alias("label")).where(usable)
    order = F.xxhash64("doc_id")
    chosen = [own.where(F.col("label") == y).orderBy(order, "doc_id").limit(texts_per_label) for y in (0, 1)]
    sample = docs.select("doc_id", "text").where(F.length("text") <= LONGEST_SAMPLE).join(F.broadcast(chosen[0].unionAll(chosen[1])), "doc_id")
    rows = sorted(sample.select(order, "doc_id", "text", "label").distinct().collect())
    return fit([r["text"] for r in rows], [r["label"] for r in rows])


def quality_score(text: str | Column, model: QualityModel) -> Column:
    """Score from 0 to 1 of a text column: the probability of a good label. An
    empty or null text gets the score of a text that fits both sides equally."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        good, bad = model.compressors()
        for texts in batches:
            x = np.array([size_difference(t, good, bad) for t in texts])
            yield pd.Series(1 / (1 + np.exp(-(model.slope * x + model.offset))))

    return score(text)
