"""Packing of tokenized documents into training sequences of fixed length.

Only documents longer than a sequence are cut. How the pieces share the
sequences is decided on the number of pieces of each length, a table with no
more rows than a sequence has tokens, so the plan's size does not depend on
the corpus:

1. linear grouping: the large lengths, in falling order, form groups of equal
   cardinality, and every piece counts as long as the longest of its group;
2. the few rounded lengths are combined into configurations by column
   generation (linear programme with a knapsack as pricing step), whose
   whole-number part is used;
3. the actual pieces take the places of their groups;
4. the pieces left over and all small ones go, longest first, to the sequence
   where they fit best.

Which lengths count as large decides how much is lost by rounding and how much
is won by combining; several bounds are tried and the plan with the fewest
sequences is taken.

The plan says for each length which ranks go where. Spark numbers the pieces
of each length and looks their places up.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempora.llm.numbering import numbered
from tempora.llm.shared_files import settled

GROUPS = 32
#: A length is large if it fills more than this share of a sequence.
LARGE_FROM = (1 / 2, 1 / 3, 1 / 4, 0)
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Beyond Latin letters and common punctuation the two tokenizer libraries
#: might class a character differently; such texts take the slower one.
_UNUSUAL = re.compile("[^\t\n\r\x20-\x7e¡-ɏ‐-‧]")


class ByteTokenizer:
    """Token ids of a byte-level BPE vocabulary file. A special token written
    in a text keeps its own id."""

    def __init__(self, content: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.exact = Tokenizer.from_str(content)
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        spec = json.loads(content)
        special = {t["content"] for t in spec.get("added_tokens", [])}
        #: Texts that the faster library might split differently.
        self.slow = re.compile("|".join([_UNUSUAL.pattern, *map(re.escape, sorted(special))]))
        ranks = {bytes(byte_of[c] for c in word): i for word, i in spec["model"]["vocab"].items() if word not in special}
        self.fast = tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def ids(self, text: str) -> list[int]:
        if self.slow.search(text):
            return self.exact.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)


@dataclass
class _Run:
    """``count`` equal sequences with ``gap`` free places. ``parts``: (length,
    first rank, pieces in each sequence, offset)."""

    count: int
    gap: int
    parts: list[tuple[int, int, int, int]]

    def split(self, n: int) -> _Run:
        """Keep the first n sequences; return the others."""
        rest = _Run(self.count - n, self.gap, [(s, r + n * k, k, o) for s, r, k, o in self.parts])
        self.count = n
        return rest


def _configurations(sizes: np.ndarray, demand: np.ndarray, room: int) -> list[tuple[int, np.ndarray]]:
    """Whole-number part of the best mix of configurations: (how often, pieces
    of each size). Column generation from one-size configurations."""
    n = len(sizes)
    basis = np.diag(room // sizes).astype(float)
    level = demand / np.diag(basis)
    for _ in range(60 * n):
        price = np.linalg.solve(basis.T, np.ones(n))
        worth, last = np.zeros(room + 1), np.full(room + 1, -1)
        order = [i for i in range(n) if price[i] > 1e-12]
        if not order:
            break
        sz, pr = sizes[order], price[order]
        for space in range(int(sz.min()), room + 1):
            options = np.where(sz <= space, worth[np.maximum(space - sz, 0)] + pr, -1.0)
            best = int(options.argmax())
            worth[space], last[space] = (options[best], order[best]) if options[best] > worth[space - 1] else (worth[space - 1], -1)
        if worth[room] < 1 + 1e-7:
            break
        column, space = np.zeros(n), room
        while space > 0:
            if last[space] < 0:
                space -= 1
            else:
                column[last[space]] += 1
                space -= int(sizes[last[space]])
        step = np.linalg.solve(basis, column)
        with np.errstate(divide="ignore", invalid="ignore"):
            ratio = np.where(step > 1e-9, level / step, np.inf)
        out = int(ratio.argmin())
        if not np.isfinite(ratio[out]):
            break
        level = np.maximum(level - ratio[out] * step, 0)
        level[out] = ratio[out]
        basis[:, out] = column
    return [(int(x + 1e-6), basis[:, i].astype(int)) for i, x in enumerate(level) if x + 1e-6 >= 1]


def packing_plan(counts: np.ndarray, room: int, groups: int = GROUPS) -> pd.DataFrame:
    """Where the pieces go, given how many there are of each length
    (``counts[length]``). Columns: length, rank (first of a run), each (pieces
    of the run in one sequence), sequence (of the first), offset."""
    return min((_plan(counts, room, groups, int(room * share)) for share in LARGE_FROM), key=lambda plan: plan[0])[1]


def _plan(counts: np.ndarray, room: int, groups: int, small: int) -> tuple[int, pd.DataFrame]:
    """Number of sequences and plan, if lengths over ``small`` are large."""
    left, rank = counts.astype(np.int64).copy(), np.zeros(room + 1, dtype=np.int64)
    runs: list[_Run] = []
    large = [s for s in range(room, small, -1) if left[s]]
    if large:
        ends = np.cumsum([left[s] for s in large])
        total, k = int(ends[-1]), min(groups, int(ends[-1]))
        cuts = np.unique(np.linspace(0, total, k + 1).round().astype(np.int64))
        sizes = np.array([large[int(np.searchsorted(ends, c, "right"))] for c in cuts[:-1]])
        sizes, at = np.unique(-sizes, return_index=True)
        sizes, begins = -sizes, cuts[:-1][at]
        demand = np.diff(np.append(begins, total))
        taken = begins.copy()
        stop = begins + demand
        firsts = ends - np.array([left[s] for s in large])
        used: list[tuple[int, int]] = []

        def chunks(group: int, n: int) -> list[tuple[int, int, int]]:
            """The next n pieces of a group: (length, first rank, number)."""
            out, place = [], int(taken[group])
            used.append((place, place + n))
            taken[group] += n
            while n:
                j = int(np.searchsorted(ends, place, "right"))
                m = min(n, int(ends[j]) - place)
                out.append((large[j], place - int(firsts[j]), m))
                place, n = place + m, n - m
            return out

        for often, column in _configurations(sizes, demand, room):
            often = min([often, *((int(stop[g] - taken[g]) // c) for g, c in enumerate(column) if c)])
            if not often:
                continue
            parts_now = [_Run(often, room, [])]
            for g in np.repeat(np.arange(len(column)), column):
                done: list[_Run] = []
                for size, first, n in chunks(int(g), often):
                    while n:
                        run = parts_now.pop(0)
                        if run.count > n:
                            parts_now.insert(0, run.split(n))
                        run.parts.append((size, first, 1, room - run.gap))
                        run.gap -= size
                        first, n = first + run.count, n - run.count
                        done.append(run)
                parts_now = done
            runs += parts_now
        # What the configurations leave over is renumbered as separate runs.
        spare = [(int(taken[g]), int(stop[g])) for g in range(len(sizes)) if taken[g] < stop[g]]
    else:
        spare, ends, firsts = [], np.empty(0), np.empty(0)
    waiting: list[tuple[int, int, int]] = []
    for place, end in spare:
        while place < end:
            j = int(np.searchsorted(ends, place, "right"))
            m = min(end, int(ends[j])) - place
            waiting.append((large[j], place - int(firsts[j]), m))
            place += m
    waiting += [(s, 0, int(left[s])) for s in range(small, 0, -1) if left[s]]

    by_gap: list[list[_Run]] = [[] for _ in range(room + 1)]
    for run in runs:
        by_gap[run.gap].append(run)
    for size, first, n in sorted(waiting, reverse=True):
        gap = size
        while n:
            while gap <= room and not by_gap[gap]:
                gap += 1
            run = by_gap[gap].pop() if gap <= room else _Run(max(1, n // (room // size)), room, [])
            each = min(run.gap // size, n)
            fits = n // each
            if run.count > fits:
                by_gap[run.gap].append(run.split(fits))
            run.parts.append((size, first, each, room - run.gap))
            run.gap -= each * size
            by_gap[run.gap].append(run)
            first, n = first + each * run.count, n - each * run.count
            gap = size
    rows, sequence = [], 0
    for run in (r for rs in by_gap for r in rs):
        rows += [(s, r, k, sequence, o) for s, r, k, o in run.parts]
        sequence += run.count
    return sequence, pd.DataFrame(rows, columns=["length", "rank", "each", "sequence", "offset"], dtype=np.int64).sort_values(["length", "rank"], ignore_index=True)


def document_pieces(docs: DataFrame, tokenizer: str, length: int, end_id: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Pieces of at most ``length`` token ids: the id column, piece, start,
    length, ids_crc32 and token_ids. A document's ids end with ``end_id``, so
    a null or empty text gives one piece of one id. If a document is cut,
    only its first piece may be shorter than ``length``."""
    key = docs.schema[id_column].dataType.simpleString()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = ByteTokenizer(tokenizer).ids
        for batch in batches:
            rows, size = [], 0
            for doc, text in zip(batch["id"], batch["text"], strict=True):
                ids = np.array([*encode(text or ""), end_id], dtype="<u4")
                edges = [0, *range((len(ids) - 1) % length + 1, len(ids) + 1, length)]
                for piece, (a, b) in enumerate(zip(edges, edges[1:], strict=False)):
                    part = ids[a:b]
                    rows.append((doc, piece, a, b - a, zlib.crc32(part.tobytes()), part.astype(np.int32)))
                size += len(ids)
                if size > 1_000_000:
                    yield pd.DataFrame(rows, columns=names)
                    rows, size = [], 0
            yield pd.DataFrame(rows, columns=names)

    names = [id_column, "piece", "start", "length", "ids_crc32", "token_ids"]
    own = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return own.mapInPandas(cut, f"`{id_column}` {key}, piece int, start long, length long, ids_crc32 long, token_ids array<int>")


def pack_sequences(docs: DataFrame, tokenizer_file: str | None = None, length: int = 1024, end_id: int = 2, id_column: str = "doc_id", text_column: str = "text", with_tokens: bool = False, groups: int = GROUPS) -> DataFrame:
    """Pack whole documents into as few sequences of ``length`` tokens as the
    plan finds.

    One row per piece: the id column, piece, start, length, ids_crc32,
    sequence_id and offset, with ``with_tokens`` also token_ids. Repeated
    rows and ids are packed like other documents; other columns are not
    looked at; an empty table gives an empty result. ``tokenizer_file``
    defaults to ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        content = f.read()
    cut = document_pieces(docs, content, length, end_id, id_column, text_column)
    pieces = settled(cut if with_tokens else cut.drop("token_ids"), "pieces")
    histogram = pieces.groupBy("length").agg(F.count("*").alias("n")).collect()  # at most `length` rows
    counts = np.zeros(length + 1, dtype=np.int64)
    for size, n in histogram:
        counts[size] = n
    plan = packing_plan(counts, length, groups)

    ranked = numbered(pieces, ["length"], [id_column, "piece"])
    keys = (plan["length"].to_numpy() << 48) + plan["rank"].to_numpy()
    firsts, each, sequence, offset = (plan[c].to_numpy() for c in ("rank", "each", "sequence", "offset"))

    def place(size: pd.Series, rank: pd.Series) -> pd.DataFrame:
        i = np.searchsorted(keys, (size.to_numpy() << 48) + rank.to_numpy(), "right") - 1
        past = rank.to_numpy() - firsts[i]
        return pd.DataFrame({"sequence_id": sequence[i] + past // each[i], "offset": offset[i] + past % each[i] * size.to_numpy()})

    placed = F.pandas_udf(place, "sequence_id long, offset long")
    columns = [id_column, "piece", "start", "length", "ids_crc32"]
    return ranked.withColumn("place", placed("length", "rank")).select(*columns, "place.sequence_id", "place.offset", *["token_ids"] * with_tokens)
