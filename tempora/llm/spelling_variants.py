"""Spelling variants of the words of a corpus.

Two words are near if one inserted, deleted or replaced letter turns one into
the other. As sets of (letter, how many of it came before) such words differ in
at most two elements. The elements are dealt to ``PARTS`` parts; two parts hold
all differences, so near words agree on the others for some choice of two. One
edit also leaves the first or the last half of the shorter word as it is. A
word therefore gets one signature for every choice of parts and each end, near
words share at least one, and an equi-join on signatures finds all pairs. Every
pair is verified by its edit distance inside the join.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain, combinations, product

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempora.llm.shared_files import settled

RUN = re.compile("[A-Za-zÀ-ÿ]+")
MIN_LENGTH = 5
MIN_COUNT = 3
#: A form must be this many times as frequent as its variant.
FORM_FACTOR = 2
PARTS = 4
#: Different words that a task counts before it hands its counts on.
WORDS_HELD = 500_000


def count_words(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``word``, ``n``: how often every run of letters occurs in the texts,
    with A to Z in lower case. Null texts have none."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"]:
                # Lower-casing bytes leaves all but A to Z alone.
                seen.update(RUN.findall((text or "").encode().lower().decode()))
                if len(seen) >= WORDS_HELD:
                    yield pd.DataFrame({"word": list(seen), "n": list(seen.values())})
                    seen.clear()
        if seen:
            yield pd.DataFrame({"word": list(seen), "n": list(seen.values())})

    parts = docs.select(F.col(text_column).alias("text")).mapInPandas(count, "word string, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n"))


def signatures(word: str) -> list[int]:
    """Signatures of a word as 64-bit numbers; near words share at least one."""
    sums = [0] * PARTS
    seen: dict[str, int] = {}
    for letter in word:
        before = seen.get(letter, 0)
        seen[letter] = before + 1
        sums[(ord(letter) + before) % PARTS] += hash((ord(letter), before))
    agreed = [hash((kept, *(sums[i] for i in kept))) for kept in combinations(range(PARTS), PARTS - 2)]
    # The shorter word of a pair has this word's length or one letter less.
    halves = {(len(word) - 1) // 2, max(len(word) - 2, 0) // 2}
    ends = [hash((half, side, *map(ord, word[:half] if side == 0 else word[len(word) - half :]))) for half in halves for side in (0, 1)]
    return [hash(pair) for pair in product(agreed, ends)]


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``near``, ``near_n``: all ordered pairs of near words of a
    table of different words (``word``, ``n``)."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys = [signatures(word) for word in batch["word"]]
            times = [len(k) for k in keys]
            yield pd.DataFrame({"signature": pd.Series(list(chain.from_iterable(keys)), dtype="int64"), "word": batch["word"].repeat(times).array, "n": batch["n"].repeat(times).array})

    signed = words.select("word", "n").mapInPandas(sign, "signature long, word string, n long")
    one, other = signed.alias("one"), signed.alias("other")
    verified = (F.col("one.word") < F.col("other.word")) & (F.levenshtein("one.word", "other.word", 1) == 1)
    # The signatures are many times larger than the words, by whose size Spark
    # would judge whether to collect them for a broadcast.
    met = one.join(other.hint("merge"), (F.col("one.signature") == F.col("other.signature")) & verified)
    both = F.array(
        F.struct(F.col("one.word").alias("word"), F.col("other.word").alias("near"), F.col("other.n").alias("near_n")),
        F.struct(F.col("other.word").alias("word"), F.col("one.word").alias("near"), F.col("one.n").alias("near_n")),
    )
    return met.select(F.inline(both)).repartition("word").distinct()


def last_forms(forms: DataFrame) -> DataFrame:
    """``word``, ``root``: where the forms of ``forms`` (word, form) lead.
    Each pass doubles the steps taken."""
    roots = settled(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(onward, "root", "left_semi").isEmpty():
            return roots
        roots = settled(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")


def spelling_variants(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, text_column: str = "text") -> DataFrame:
    """The words of a corpus, grouped under their most frequent spellings.

    One row for each different word of at least ``min_length`` letters that
    occurs ``min_count`` times or more: word, form, root, n, n_near, form_n.
    ``n_near`` counts its near words. ``form`` is the most frequent of them
    (ties: the smallest in code-point order) if it is at least twice as
    frequent as the word, else null; ``root`` is the last word that forms lead
    to, the word itself if it has none. Null and empty texts hold no words, an
    empty table gives an empty result; columns but the text are not looked at.
    """
    found = count_words(docs, text_column).where((F.length("word") >= min_length) & (F.col("n") >= min_count))
    words = settled(found, "words")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near"))).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    joined = words.join(near, "word", "left")
    form_n = -F.col("best.order")
    has_form = form_n >= FORM_FACTOR * F.col("n")
    formed = settled(joined.select("word", F.when(has_form, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(has_form, form_n).alias("form_n")), "forms")
    roots = last_forms(formed.where("form IS NOT NULL"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
