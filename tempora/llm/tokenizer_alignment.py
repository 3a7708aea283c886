"""Which tokens of one tokenizer correspond to which of another.

Byte offsets at which tokens of both end cut a text into groups. Neither
tokenizer joins characters across a single blank or line break between other
characters, so a text can be cut there and its parts be aligned alone.

Very long documents are dealt to tasks as ranges that end anywhere. A range
yields a fragment: the text before its first cut, the groups between its cuts
and the text after its last cut. Fragments are joined in any bracketing, which
completes the text between them, by a tree of aggregations.

In how many documents two ids correspond is counted over the corpus and looked
up again by blocks of documents, so a frequent pair costs each block one row.
"""

from __future__ import annotations

import hashlib
import os
import pickle
import re
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tempora.llm.sequence_packing import ByteTokenizer
from tempora.llm.shared_files import settled

CUT = re.compile(r"(?<=\S)(?=[ \n]\S)")
#: Longer documents are dealt to several tasks, a range of so many characters each.
RANGE = 1 << 20
TEXT_AT_ONCE = 1 << 18
#: A block of documents is closed once it has so many characters.
BLOCK_TEXT = 1 << 21
#: Fragments that one task joins at a time.
FAN_IN = 8
#: Links in a group from which on its equal ids are counted before they meet.
LARGE_GROUP = 4096


class Groups(NamedTuple):
    """Some consecutive groups. ``same``: both tokenizers give the text's own
    bytes; ``listed``: the ids as text; ``pairs``: ids that share a group
    (first << 32 | second), ``times``: how often."""

    n_a: int = 0
    n_b: int = 0
    n_groups: int = 0
    n_links: int = 0
    same: bool = True
    listed: str = ""
    pairs: np.ndarray = np.empty(0, dtype=np.int64)
    times: np.ndarray = np.empty(0, dtype=np.int64)


def _summed(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different keys in order, each with the sum of its times."""
    order = np.argsort(keys, kind="stable")
    keys, running = keys[order], np.cumsum(times[order])
    last = np.flatnonzero(np.append(keys[1:] != keys[:-1], True)) if len(keys) else np.empty(0, dtype=np.int64)
    return keys[last], np.diff(running[last], prepend=0)


def combined(parts: Sequence[Groups]) -> Groups:
    """The groups of all parts, in their order."""
    if not parts:
        return Groups()
    n_a, n_b, n_groups, n_links, same, listed, pairs, times = zip(*parts, strict=True)
    found, total = _summed(np.concatenate(pairs), np.concatenate(times))
    return Groups(sum(n_a), sum(n_b), sum(n_groups), sum(n_links), all(same), ";".join(filter(None, listed)), found, total)


class Fragment(NamedTuple):
    """A range of a text: what precedes its first cut, the groups between its
    cuts, what follows its last cut. Without a cut, ``groups`` is None and
    ``head`` the whole range."""

    head: str
    groups: Groups | None = None
    tail: str = ""


class Aligner:
    """Groups of the tokens of a byte-level BPE vocabulary file (a) and a
    sentencepiece model (b)."""

    def __init__(self, vocabulary: str, model: bytes):
        import sentencepiece

        self.a = ByteTokenizer(vocabulary)
        self.a.exact.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        if any(re.search("[^▁]▁|\n", p) for p in pieces):
            raise ValueError("the sentencepiece vocabulary joins characters across blanks or line breaks")
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.a_lengths = np.array([len(self.a.fast.decode_single_token_bytes(i)) for i in range(self.a.fast.n_vocab)])
        self.b_lengths = np.array([len(piece) for piece in self.b_bytes])
        #: Ids as text, with what can follow them in a list of groups.
        self.written = [f"{i}{mark}" for marks, n in ((",|", len(self.a_lengths)), (",;", len(pieces))) for mark in marks for i in range(n)]

    def _tokens(self, text: str) -> tuple[list[int], list[int], bool]:
        """Ids of both tokenizers and whether both give the text's bytes."""
        # The model puts a blank before every text; before a line break it is a
        # token of its own, which the text does not have.
        b = self.b.encode(text[1:]) if text[0] == " " else self.b.encode(text)[1:]
        same = b"".join(map(self.b_bytes.__getitem__, b)) == text.encode()
        return (self.a.ids(text), b, True) if same else ([], [], False)

    def align(self, texts: Sequence[str]) -> list[Groups]:
        """Groups of every text. Both ends of a text are cuts or ends of its
        document."""
        tokens = [self._tokens(text) if text else ([], [], True) for text in texts]
        sizes_a, sizes_b = (np.array([len(t[side]) for t in tokens], dtype=np.int64) for side in (0, 1))
        a, b = (np.fromiter(chain.from_iterable(t[side] for t in tokens), dtype=np.int64) for side in (0, 1))
        if not len(a):
            return [Groups(same=t[2]) for t in tokens]
        # The texts follow each other in one long run of bytes.
        ends_a, ends_b = np.cumsum(self.a_lengths[a]), np.cumsum(self.b_lengths[b])
        is_end = np.zeros((2, int(ends_a[-1]) + 1), dtype=bool)
        is_end[0, ends_a] = is_end[1, ends_b] = True
        closes_a, closes_b = is_end[1, ends_a], is_end[0, ends_b]
        group_a, group_b = np.cumsum(closes_a) - closes_a, np.cumsum(closes_b) - closes_b
        many_a, many_b = np.bincount(group_a), np.bincount(group_b)
        first_a, first_b = np.cumsum(many_a) - many_a, np.cumsum(many_b) - many_b
        owner = np.repeat(np.arange(len(texts)), sizes_a)[first_a]

        written = np.empty(len(a) + len(b), dtype=np.int64)
        written[np.arange(len(a)) + first_b[group_a]] = a + closes_a * len(self.a_lengths)
        written[np.arange(len(b)) + (first_a + many_a)[group_b]] = b + closes_b * len(self.b_lengths) + 2 * len(self.a_lengths)
        ends = np.cumsum(sizes_a + sizes_b)
        marks = written.tolist()
        listed = ["".join(map(self.written.__getitem__, marks[x:y]))[:-1] for x, y in zip(ends - sizes_a - sizes_b, ends, strict=True)]

        # Every token of a meets those of b in its group; in large groups equal
        # ids are counted first.
        links = many_a * many_b
        large = links > LARGE_GROUP
        partners = np.where(large, 0, many_b)[group_a]
        step = np.arange(int(partners.sum())) - np.repeat(np.cumsum(partners) - partners, partners)
        keys = [(np.repeat(owner[group_a], partners) * len(self.a_lengths) + np.repeat(a, partners)) * len(self.b_lengths) + b[np.repeat(first_b[group_a], partners) + step]]
        times = [np.ones(len(step), dtype=np.int64)]
        for g in np.flatnonzero(large):
            ones, n = np.unique(a[first_a[g] : first_a[g] + many_a[g]], return_counts=True)
            others, m = np.unique(b[first_b[g] : first_b[g] + many_b[g]], return_counts=True)
            keys.append(np.add.outer((owner[g] * len(self.a_lengths) + ones) * len(self.b_lengths), others).ravel())
            times.append(np.outer(n, m).ravel())
        found, total = _summed(np.concatenate(keys), np.concatenate(times))
        text_of, pair = np.divmod(found, len(self.a_lengths) * len(self.b_lengths))
        pair = (pair // len(self.b_lengths) << 32) + pair % len(self.b_lengths)
        edges = np.searchsorted(text_of, np.arange(len(texts) + 1))
        n_groups, n_links = np.bincount(owner, minlength=len(texts)), np.bincount(owner, links, len(texts)).astype(np.int64)
        return [
            Groups(len(t[0]), len(t[1]), int(n_groups[i]), int(n_links[i]), t[2], listed[i], pair[edges[i] : edges[i + 1]], total[edges[i] : edges[i + 1]])
            for i, t in enumerate(tokens)
        ]

    def groups(self, text: str) -> Groups:
        return self.align([text])[0]

    def documents(self, texts: Sequence[str | None]) -> list[Groups]:
        """Groups of whole texts; none where the tokens lack bytes of one."""
        return self.align([" " + text if text else "" for text in texts])

    def fragment(self, text: str) -> Fragment:
        """The fragment of a range that begins and ends anywhere."""
        cuts = [m.start() for m in CUT.finditer(text)]
        return Fragment(text[: cuts[0]], self.groups(text[cuts[0] : cuts[-1]]), text[cuts[-1] :]) if cuts else Fragment(text)

    def join(self, left: Fragment, right: Fragment) -> Fragment:
        """The fragment of two neighbouring ranges (associative)."""
        if left.groups and right.groups:
            return Fragment(left.head, combined([left.groups, self.groups(left.tail + right.head), right.groups]), right.tail)
        # One side is open at both ends; where they meet there may be new cuts.
        between = self.fragment((left.tail if left.groups else left.head) + right.head)
        if left.groups:
            if not between.groups:
                return Fragment(left.head, left.groups, between.head)
            return Fragment(left.head, combined([left.groups, self.groups(between.head), between.groups]), between.tail)
        if right.groups:
            if not between.groups:
                return Fragment(between.head, right.groups, right.tail)
            return Fragment(between.head, combined([between.groups, self.groups(between.tail), right.groups]), right.tail)
        return between

    def whole(self, fragment: Fragment) -> Groups:
        """Groups of a document, given the fragment of all of it."""
        found = combined([self.groups(fragment.head), *([fragment.groups] if fragment.groups else []), self.groups(fragment.tail)])
        return found if found.same else Groups()


def _block(documents: list[tuple[object, Groups]]) -> pd.DataFrame:
    """One row for some documents. ``pairs`` are the different id pairs of all
    of them, ``holders`` the documents that have each; ``members`` and
    ``times`` are the pairs of one document after the other."""
    ids, groups = zip(*documents, strict=True)
    sizes = [len(g.pairs) for g in groups]
    every, times = np.concatenate([g.pairs for g in groups]), np.concatenate([g.times for g in groups])
    pairs, members, holders = np.unique(every, return_inverse=True, return_counts=True)
    row = {"ids": list(ids)} | {c: [getattr(g, c) for g in groups] for c in COUNTS}
    row |= {"digests": [hashlib.sha256(g.listed.encode()).hexdigest() if g.n_a else "" for g in groups]}
    row |= {"sizes": sizes, "pairs": pairs, "holders": holders, "members": members.astype("<i4").tobytes(), "times": times.astype("<i8").tobytes()}
    return pd.DataFrame({c: [v] for c, v in row.items()})


COUNTS = ("n_a", "n_b", "n_groups", "n_links")
BLOCK = "n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, digests array<string>, sizes array<long>, pairs array<long>, holders array<long>, members binary, times binary"


def _align_long(docs: DataFrame, files: tuple[str, bytes], schema: str) -> DataFrame | None:
    """Blocks of one document each for documents longer than a range."""
    ranges = F.expr(f"transform(sequence(0, length(text) div {RANGE}), i -> substring(concat(' ', text), i * {RANGE} + 1, {RANGE}))")
    numbered = docs.withColumn("row", F.monotonically_increasing_id())
    stored = settled(numbered.select("row", "id", F.posexplode(ranges).alias("place", "part")), "ranges")
    last = stored.agg(F.max("place")).first()[0]
    if last is None:
        return None

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = Aligner(*files)
        for batch in batches:
            yield batch.drop(columns="part").assign(fragment=[pickle.dumps(aligner.fragment(part)) for part in batch["part"]])

    def join(group: pd.DataFrame) -> pd.DataFrame:
        parts = map(pickle.loads, group.sort_values("place")["fragment"])
        return group.iloc[:1].assign(place=group["place"] // FAN_IN, fragment=pickle.dumps(reduce(Aligner(*files).join, parts)))

    def finish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = Aligner(*files)
        for batch in batches:
            for doc, fragment in zip(_objects(batch["id"]), batch["fragment"], strict=True):
                yield _block([(doc, aligner.whole(pickle.loads(fragment)))])

    columns = f"row long, id {docs.schema['id'].dataType.simpleString()}, place int, fragment binary"
    fragments = stored.repartition("row", "place").mapInPandas(read, columns)
    while last > 0:
        fragments = fragments.groupBy("row", F.floor(F.col("place") / FAN_IN)).applyInPandas(join, columns)
        last //= FAN_IN
    return fragments.mapInPandas(finish, schema)


def _objects(column: pd.Series) -> list:
    return column.astype(object).where(column.notna(), None).tolist()


def align_tokenizers(docs: DataFrame, vocabulary_file: str | None = None, model_file: str | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Groups of corresponding tokens in whole texts, each text after a blank.

    One row per document: the id column, n_a and n_b (tokens), n_groups,
    n_links (pairs of tokens that share a group), n_best (links whose pair of
    ids is found in most documents among the pairs of its first id),
    count_sum (over links, the number of documents with their pair) and
    groups_sha256. Null and empty texts and texts whose tokens do not give back
    their bytes have no tokens: zeros and an empty string. Repeated rows count
    as documents of their own; other columns are not looked at. The files
    default to ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in the folder
    that TOKENIZER_DIR names.
    """
    with open(vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        vocabulary = f.read()
    with open(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        files = vocabulary, f.read()
    key = docs.schema[id_column].dataType.simpleString()
    schema = f"ids array<{key}>, {BLOCK}"

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner, held, size = Aligner(*files), [], 0
        for batch in batches:
            texts = batch["text"].tolist()
            ends = np.cumsum([len(t or "") for t in texts])
            cuts = np.unique(np.searchsorted(ends, np.arange(TEXT_AT_ONCE, int(ends[-1]) if len(ends) else 0, TEXT_AT_ONCE)) + 1)
            ids = _objects(batch["id"])
            for a, b in zip([0, *cuts], [*cuts, len(texts)], strict=True):
                held += zip(ids[a:b], aligner.documents(texts[a:b]), strict=True)
                size += sum(len(t or "") for t in texts[a:b])
                if size >= BLOCK_TEXT:
                    yield _block(held)
                    held, size = [], 0
        if held:
            yield _block(held)

    own = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    is_long = F.coalesce(F.length("text") > RANGE, F.lit(False))
    blocks = own.where(~is_long).mapInPandas(align, schema)
    long_blocks = _align_long(own.where(is_long), files, schema)
    blocks = settled((blocks if long_blocks is None else blocks.unionAll(long_blocks)).withColumn("block", F.monotonically_increasing_id()), "alignments")

    counts = blocks.select(F.inline(F.arrays_zip("pairs", "holders"))).groupBy("pairs").agg(F.sum("holders").alias("n"))
    most = F.max("n").over(Window.partitionBy(F.shiftright("pairs", 32)))
    counts = counts.select("pairs", "n", (F.col("n") == most).alias("best"))
    wanted = blocks.select("block", F.explode("pairs").alias("pairs"))
    found = F.array_sort(F.collect_list(F.struct("pairs", "n", "best"))).alias("found")
    looked_up = wanted.join(counts, "pairs").groupBy("block").agg(found).select("block", F.col("found.n").alias("counts"), F.col("found.best").alias("best"))

    def total(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                members, times = np.frombuffer(row.members, dtype="<i4"), np.frombuffer(row.times, dtype="<i8")
                ends = np.cumsum(row.sizes)
                sums = {}
                for name, worth in (("n_best", row.best), ("count_sum", row.counts)):
                    running = np.append(0, np.cumsum(times * worth[members].astype(np.int64))) if len(members) else np.zeros(1, dtype=np.int64)
                    sums[name] = running[ends] - running[ends - row.sizes]
                yield pd.DataFrame({id_column: row.ids} | {c: getattr(row, c) for c in COUNTS} | sums | {"groups_sha256": row.digests})

    empty = F.array().cast("array<long>")
    joined = blocks.drop("pairs", "holders").join(looked_up, "block", "left").withColumns({"counts": F.coalesce("counts", empty), "best": F.coalesce("best", F.array().cast("array<boolean>"))})
    return joined.mapInPandas(total, f"`{id_column}` {key}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")
