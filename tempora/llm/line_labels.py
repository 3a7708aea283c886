"""Quality rules on lines: content or boilerplate.

A linear-chain conditional random field labels the lines of a text. What a
line looks like speaks for one of the labels; neighbouring lines tend to share
one. Viterbi decoding finds the best labels of the whole text, and a text is
kept if enough of its words stand in content lines.

Labels exist for texts only, so the field is fitted in steps: all lines of a
good text are content; lines of a bad text start as boilerplate, and those
that look like lines of good texts become content. Its weights then maximise
the likelihood of each label given the line and both neighbours' labels.

Beside the verdict there are counts that plain rules use: words, symbols,
repeated lines and repeated passages.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tempora.llm.words import SEPARATORS, blocks, window_hashes

SYMBOLS = "#*$%&|<>"
LEAST_WORDS = 10
PASSAGE_WORDS = 5
MOST_REPEATED_PERCENT = 20
LEAST_CONTENT_SHARE = 0.5
#: Bounds of the labelled sample that the field is fitted on.
TEXTS_PER_LABEL = 800
LONGEST_SAMPLE = 100_000

_GAPS = SEPARATORS.decode()
_WORD = re.compile(rf"[^{re.escape(_GAPS)}]")
FEATURES = (
    "some symbols", "many symbols", "capitals only", "many double exclamation marks", "some repeated words",
    "many repeated words", "same as an earlier line", "few words", "no closing mark", "long words",
)


def line_traits(line: str, seen: bool) -> int:
    """The ``FEATURES`` of a line with words, as bits."""
    words = line.split()
    n = len(words)
    if not n:  # words of blanks that only other alphabets know
        return 0
    symbols = sum(map(line.count, SYMBOLS))
    distinct = len(set(words))
    traits = (
        20 * symbols >= n, 3 * symbols >= n, line.isupper(), 3 * line.count("!!") >= n, 4 * distinct < 3 * n,
        2 * distinct < n, seen, n < 4, words[-1][-1] not in ".!?:;…\"')»”", len(line) > 14 * n,
    )
    return sum(1 << i for i, x in enumerate(traits) if x)


def text_lines(text: str) -> tuple[list[int], list[int], int]:
    """Features and number of words of every line with a word, and how many of
    these lines are equal to an earlier one."""
    traits, sizes, seen, repeated = [], [], set(), 0
    for line in text.split("\n"):
        if _WORD.search(line):
            again = line in seen
            repeated += again
            seen.add(line)
            traits.append(line_traits(line, again))
            sizes.append(len(line.encode("utf-8", "surrogatepass").split()))
    return traits, sizes, repeated


@dataclass(frozen=True)
class LineField:
    """``content[features]``: what speaks for content in such a line;
    ``same``: what speaks for the label of a neighbour."""

    content: np.ndarray
    same: float

    def decode(self, traits: list[int]) -> list[bool]:
        """The most likely labels of the lines, True for content; a tie is
        content."""
        scores = self.content[traits].tolist()
        good = bad = 0.0
        back = []
        for score in scores:
            from_good, from_bad = good >= bad - self.same, bad > good - self.same
            back.append((from_good, not from_bad))
            good, bad = max(good, bad - self.same) + score, max(bad, good - self.same)
        label, labels = good >= bad, []
        for via_good, via_good_to_bad in reversed(back):
            labels.append(label)
            label = via_good if label else via_good_to_bad
        return labels[::-1]


def _bits(traits: np.ndarray) -> np.ndarray:
    return (traits[:, None] >> np.arange(len(FEATURES)) & 1).astype(float)


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> np.ndarray:
    x = np.column_stack([x, np.ones(len(x))])
    beta, pull = np.zeros(x.shape[1]), np.full(x.shape[1], 1.0)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + np.diag(pull), x.T @ (weight * (y - p)) - pull * beta)
        beta += np.clip(step, -3, 3)
    return beta


def fit(texts: list[str], labels: list[int]) -> LineField:
    """Field from labelled texts (1 good, 0 bad). Without texts of both labels
    every line counts as content."""
    lines = [text_lines(t)[0] for t in texts]
    traits = np.array([x for own in lines for x in own], dtype=np.int64)
    good = np.repeat(np.array(labels, dtype=float), [len(own) for own in lines])
    every = np.arange(1 << len(FEATURES))
    if len(set(good.tolist())) < 2:
        return LineField(np.ones(len(every)), 0.0)
    x, y = _bits(traits), good.copy()
    weight = np.where(good == 1, 0.5 / (good == 1).sum(), 0.5 / (good == 0).sum()) * len(good)
    for _ in range(3):
        beta = _logistic(x, y, weight)
        y = np.where(good == 1, 1.0, (np.column_stack([x, np.ones(len(x))]) @ beta > 0).astype(float))
    text = np.repeat(np.arange(len(lines)), [len(own) for own in lines])
    sign, joined = 2 * y - 1, np.r_[text[1:] == text[:-1], False]
    after = np.where(joined, np.r_[sign[1:], 0], 0)
    before = np.r_[0, np.where(joined[:-1], sign[:-1], 0)]
    beta = _logistic(np.column_stack([x, before + after]), y, weight)
    # The log odds move by 2 * same when one neighbour changes its label.
    return LineField(_bits(every) @ beta[: len(FEATURES)] + beta[-1], float(max(beta[-2], 0.0)))


def fit_on(docs: DataFrame, labels: DataFrame, texts_per_label: int = TEXTS_PER_LABEL) -> LineField:
    """Field from a bounded sample of the ``docs`` (doc_id, text) that
    ``labels`` (doc_id, quality) marks 0 or 1; the same tables give the same
    sample."""
    order = F.xxhash64("doc_id")
    own = labels.select("doc_id", F.col("quality").alias("label"))
    chosen = [own.where(F.col("label") == y).orderBy(order, "doc_id").limit(texts_per_label) for y in (0, 1)]
    sample = docs.select("doc_id", "text").where(F.length("text") <= LONGEST_SAMPLE).join(F.broadcast(chosen[0].unionAll(chosen[1])), "doc_id")
    rows = sorted(sample.select("doc_id", "text", "label").distinct().collect())
    return fit([r["text"] for r in rows], [r["label"] for r in rows])


def repeated_words(words: np.ndarray) -> int:
    """Words in passages of ``PASSAGE_WORDS`` words found twice or more."""
    passages = window_hashes(words, PASSAGE_WORDS)
    _, place, n = np.unique(passages, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(n[place] > 1)
    cover = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(cover, starts, 1)
    np.add.at(cover, starts + PASSAGE_WORDS, -1)
    return int((np.cumsum(cover) > 0).sum())


RESULT = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, content_share double, base_failed boolean, kept boolean"


def judge(text: str | Column, field: LineField) -> Column:
    """Counts and verdict for a text column, as a struct of ``RESULT``.

    content_share is the share of words in content lines, 0 without words.
    base_failed: fewer than ``LEAST_WORDS`` words, or too many in repeated
    passages. kept: not base_failed and enough content. A null text is judged
    like an empty one.
    """

    @F.pandas_udf(RESULT)
    def rules(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            texts = texts.tolist()
            rows = []
            for block in blocks(texts):
                for i, j in enumerate(block.texts):
                    text, words = texts[j] or "", block.of(i)
                    n, again = len(words), repeated_words(words)
                    traits, sizes, repeated = text_lines(text)
                    content = sum(size for size, good in zip(sizes, field.decode(traits), strict=True) if good)
                    failed = n < LEAST_WORDS or 100 * again > MOST_REPEATED_PERCENT * n
                    share = content / n if n else 0.0
                    rows.append((n, len(text) - sum(map(text.count, _GAPS)), sum(map(text.count, SYMBOLS)), repeated, again, share, failed, not failed and share >= LEAST_CONTENT_SHARE))
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in RESULT.split(", ")])

    return rules(text)
