"""Passages that stand more than once in a corpus, by recompression.

Recompression rewrites every text in rounds. Each round names runs of one
symbol and then pairs of neighbouring symbols; names are hashes of what they
stand for, so they are the same in the whole corpus, and whether two symbols
become a pair depends on their names alone. Equal passages are therefore
rewritten equally, except near their ends.

1. In every window of words the high-level symbol with the smallest name marks
   a place. The words around it are looked up in the whole corpus; where they
   stand only once, no window at that place can be repeated. This leaves few
   windows outside of repeated passages.
2. The windows at the other places are verified by their whole content.
3. All words under a repeated window are removed.

Windows without a symbol that is safe from their ends (inside long runs, say)
are looked up themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempora.llm.shared_files import settled
from tempora.llm.words import Block, blocks, mix, window_hashes

ROUNDS = 2
#: Words before and after the start of a symbol on which its name and borders
#: may depend. Symbols that depend on more are not used as marks.
BEFORE, AFTER = 8, 10
_FAR = np.iinfo(np.uint64).max
_PLACE_BITS = np.uint64(32)


def _joined(names: np.ndarray, low: np.ndarray, high: np.ndarray, starts: np.ndarray, with_next: np.ndarray, combine) -> tuple[np.ndarray, ...]:
    """Symbols after those marked ``with_next`` were joined with the next one.
    ``low`` and ``high`` bound the words on which a symbol depends; each now
    depends on its neighbours too."""
    first = np.flatnonzero(np.r_[True, ~with_next[:-1]])
    last = np.r_[first[1:], len(names)] - 1
    low = np.minimum(low[np.maximum(first - 1, 0)], low[first])
    high = np.maximum(high[np.minimum(last + 1, len(high) - 1)], high[last])
    return combine(first, last), low, high, starts[first]


def marks(words: np.ndarray) -> np.ndarray:
    """For every word the name of the high-level symbol that starts there and
    is usable as a mark; the largest number where there is none."""
    n = len(words)
    names, starts = words, np.arange(n)
    low, high = starts, starts + 1
    for turn in range(ROUNDS):
        same = np.r_[names[1:] == names[:-1], False]
        current = names

        def run(first: np.ndarray, last: np.ndarray) -> np.ndarray:
            return np.where(last > first, mix(current[first] + (last - first).astype(np.uint64)), current[first])

        names, low, high, starts = _joined(names, low, high, starts, same, run)
        left = (mix(names + np.uint64(turn + 1)) & np.uint64(1)).astype(bool)
        paired = np.r_[left[:-1] & ~left[1:], False]
        single = names

        def pair(first: np.ndarray, last: np.ndarray) -> np.ndarray:
            return np.where(last > first, mix(single[first] * np.uint64(3) + mix(single[last])), single[first])

        names, low, high, starts = _joined(names, low, high, starts, paired, pair)
    out = np.full(n, _FAR, dtype=np.uint64)
    safe = (starts - low <= BEFORE) & (high - starts <= AFTER)
    out[starts[safe]] = names[safe]
    return out


def window_keys(words: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """For every window of ``width`` words the hash of the words around its
    mark, or of all its words if it has none, and the word where the mark (or
    the window) starts. Equal windows have equal hashes."""
    n = len(words) - width + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64)
    named = marks(words)
    ranked = np.where(named == _FAR, _FAR, (named >> _PLACE_BITS << _PLACE_BITS) | np.arange(len(words), dtype=np.uint64))
    # Smallest over the marks that lie far enough from both ends, by doubling.
    least, reach, span = ranked[BEFORE:], 1, width - AFTER - BEFORE + 1
    while reach < span:
        step = min(reach, span - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    least = least[:n]
    alone = np.flatnonzero(least == _FAR)
    place = (least & np.uint64((1 << 32) - 1)).astype(np.int64)
    place[alone] = BEFORE
    keys = window_hashes(words, BEFORE + AFTER)[place - BEFORE]
    if len(alone):
        keys[alone] = mix(window_hashes(words, width)[alone] + np.uint64(1))
        place[alone] = alone
    return keys, place


class _Windows:
    """Windows of a block of texts that lie within one text."""

    def __init__(self, block: Block, width: int):
        self.words, self.width = block.hashes, width
        self.text = np.repeat(np.arange(len(block.texts)), np.diff(block.first))
        n = max(len(self.words) - width + 1, 0)
        self.start = np.flatnonzero(self.text[:n] == self.text[width - 1 : width - 1 + n])

    def hashes(self) -> np.ndarray:
        return window_hashes(self.words, self.width)[self.start]

    def among(self, values: np.ndarray, known: list) -> np.ndarray:
        """Which windows have a value that is known for their text."""
        some = [np.asarray(own).view(np.uint64) + mix(np.array([i + 1], dtype=np.uint64)) for i, own in enumerate(known) if own is not None]
        if not some:
            return np.zeros(len(values), dtype=bool)
        return np.isin(values + mix(self.text[self.start].astype(np.uint64) + np.uint64(1)), np.concatenate(some))


def _rows(ids: np.ndarray, text: np.ndarray, values: np.ndarray) -> pd.DataFrame:
    """One row for each text and distinct value of a block. ``known``: the
    block has the value elsewhere too. ``asks``: the row is to be compared with
    other blocks; of known rows one for each value is enough."""
    order = np.lexsort((text, values))
    text, values = text[order], values[order]
    start = np.r_[True, values[1:] != values[:-1]][: len(values)]
    first = np.flatnonzero(start | np.r_[True, text[1:] != text[:-1]][: len(values)])
    known = np.r_[~start[1:], False][: len(values)] | ~start
    return pd.DataFrame({"id": ids[text[first]], "value": values[first].view(np.int64), "known": known[first], "asks": start[first]})


def _met(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Of rows sorted by value, those not yet known whose neighbour has the
    same value."""
    held, before = None, None
    for batch in batches:
        if not len(batch):
            continue
        batch = batch if held is None else pd.concat([held, batch], ignore_index=True)
        value = batch["value"].to_numpy()
        same = value[1:] == value[:-1]
        found = np.r_[before is not None and value[0] == before, same] & ~batch["known"].to_numpy()
        found[:-1] |= same & ~batch["known"].to_numpy()[:-1]
        yield batch.loc[:, ["id", "value"]][:-1][found[:-1]]
        held, before = batch[-1:], value[-2] if len(value) > 1 else before
    if held is not None and before is not None and held["value"].iloc[0] == before and not held["known"].iloc[0]:
        yield held[["id", "value"]]


def _repeated(rows: DataFrame, name: str) -> DataFrame:
    """``id`` and ``name``: for each text its values that also stand elsewhere.
    A value that stands in very many texts is known within the blocks already,
    and few of its rows are dealt out."""
    rows = settled(rows, name)
    asked = rows.where("asks").repartition("value").sortWithinPartitions("value")
    met = asked.mapInPandas(_met, rows.select("id", "value").schema)
    return rows.where("known").select("id", "value").unionAll(met).groupBy("id").agg(F.collect_list("value").alias(name))


def _kept_text(data: bytes, starts: np.ndarray, ends: np.ndarray, keep: np.ndarray) -> str:
    """Words to keep, joined by blanks."""
    change = np.flatnonzero(np.diff(np.r_[False, keep, False].astype(np.int8))).tolist()
    runs = [data[starts[a] : ends[b - 1]].split() for a, b in zip(change[::2], change[1::2], strict=True)]
    return b" ".join([word for run in runs for word in run]).decode("utf-8", "replace")


def remove_repeated(docs: DataFrame, width: int = 35, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Texts without the words of repeated passages.

    A passage of ``width`` words (18 or more) is repeated if its sequence of
    words starts anywhere else, in the same text too. One row per row of
    ``docs``: the id column, n_words, n_removed and text, the words kept,
    joined by blanks. A null or empty text has no words and gives an empty
    one. Ids should be unique: rows that share an id count as one document
    when passages are compared. Rows without an id are not compared and keep
    all words. An empty table gives an empty result.
    """
    own = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def each_block(batches: Iterator[pd.DataFrame], column: str | None = None) -> Iterator[tuple[np.ndarray, Block, list]]:
        for batch in batches:
            ids, known = batch["id"].to_numpy(), batch[column].tolist() if column else []
            for block in blocks(batch["text"].tolist()):
                places = slice(block.texts.start, block.texts.stop)
                yield ids[places], block, known[places]

    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for ids, block, _ in each_block(batches):
            windows = _Windows(block, width)
            if len(windows.start):
                key, place = (x[windows.start] for x in window_keys(windows.words, width))
                # One row for each mark, and for each window without one.
                _, first = np.unique(place + (place == windows.start) * len(windows.words), return_index=True)
                yield _rows(ids, windows.text[windows.start][first], key[first])

    def open_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for ids, block, known in each_block(batches, "places"):
            windows = _Windows(block, width)
            if len(windows.start):
                sought = windows.among(window_keys(windows.words, width)[0][windows.start], known)
                yield _rows(ids, windows.text[windows.start][sought], windows.hashes()[sought])

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for ids, block, known in each_block(batches, "repeated"):
            windows = _Windows(block, width)
            cover = np.zeros(len(windows.words) + 1, dtype=np.int64)
            if len(windows.start):
                found = windows.start[windows.among(windows.hashes(), known)]
                np.add.at(cover, found, 1)
                np.add.at(cover, found + width, -1)
            keep, rows = np.cumsum(cover)[:-1] == 0, []
            for a, b in zip(block.first.tolist(), block.first[1:].tolist(), strict=False):
                rows.append((b - a, b - a - int(keep[a:b].sum()), _kept_text(block.data, block.starts[a:b], block.ends[a:b], keep[a:b])))
            yield pd.DataFrame(rows, columns=["n_words", "n_removed", "text"]).assign(id=ids)

    kind = docs.schema[id_column].dataType.simpleString()
    row = f"id {kind}, value long, known boolean, asks boolean"
    texts = own.repartition("id")
    places = _repeated(own.where("id is not null").mapInPandas(keys, row), "places")
    repeated = _repeated(texts.join(places, "id").mapInPandas(open_windows, row), "repeated")
    result = texts.join(repeated, "id", "left").mapInPandas(cut, f"id {kind}, n_words long, n_removed long, text string")
    return result.withColumnRenamed("id", id_column)
