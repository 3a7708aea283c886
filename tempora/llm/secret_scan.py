"""Secrets in texts: known forms and strings that look random.

Known forms are key assignments, access keys and long hexadecimal strings.
Beyond these, every candidate string (a run of characters as used in keys) is
searched with a sliding window: if the characters of one class in a window are
as varied as random ones, by their Shannon entropy, the string is reported.
The counts in the window change by one character in and one out, so a string
of any length takes time in proportion to it. Windows that mostly consist of
words or of runs through the alphabet are harmless: names in program code are
varied, too.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kind, pattern, group whose length counts, least length.
KNOWN_FORMS = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII), 2, 12),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 16),
)
_LONG_HEX = re.compile(r"[0-9a-f]{16,}")
WINDOW, SHORTEST = 20, 16
CANDIDATE = re.compile(rf"[A-Za-z0-9+/_=-]{{{SHORTEST},}}")
#: Character classes with the least entropy, in bits, that counts as random in
#: windows of ``SHORTEST`` to ``WINDOW`` characters full of them (one in 200
#: random strings over the class has less), and the share of a window that
#: harmless parts must make to excuse it. Letters of one case form words by
#: chance more often, so there they must make more.
CLASSES = (
    ("mixed", frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"), (3.32, 3.38, 3.46, 3.51, 3.62), 0.43),
    ("lower_digits", frozenset("abcdefghijklmnopqrstuvwxyz0123456789"), (3.07, 3.16, 3.19, 3.28, 3.34), 0.65),
    ("upper_digits", frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"), (3.07, 3.16, 3.19, 3.28, 3.34), 0.65),
    ("hex", frozenset("0123456789abcdefABCDEF"), (2.60, 2.66, 2.71, 2.79, 2.82), 0.65),
)
#: Harmless strings of key-like characters.
ALLOWED = (
    re.compile(r"[A-Za-z]?[a-z]+|[A-Z]+"),  # one word, however long
    re.compile(r"[0-9]+"),  # numbers
    re.compile(r"(?:(?:(?:[A-Z]?[a-z]{2,}+|[A-Z]+(?=[A-Z][a-z])|[A-Z]{2,}+(?![a-z]))++[0-9]{0,4}+|[0-9]++|[A-Za-z][a-z]?|(?=[-_/+=]))(?:[-_/+=]++|$))++"),  # joined words and numbers, paths
    re.compile(r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"),  # record identifiers
    re.compile(r"(.{1,4})\1+.{0,3}"),  # rulers and repeated patterns
)
#: Parts of strings that may be words, and those that can be spoken.
_PART = re.compile(r"[A-Z]?[a-z]{2,}+|[A-Z]{3,}(?![a-z])|(?<![A-Za-z0-9])[0-9]++(?![A-Za-z0-9])|[-_/+=]")
_SPOKEN = re.compile(r"[^aeiouy]{0,3}(?:[aeiouy]{1,3}[^aeiouy]{1,4}+)*+[aeiouy]{0,3}", re.IGNORECASE)
_TERM = [0.0] + [n * math.log2(n) for n in range(1, WINDOW + 2)]


def harmless_upto(text: str) -> list[int]:
    """For each place of a string, how many characters before it are harmless:
    those of a word that can be spoken, after its second letter, as random
    strings hold short ones by chance; numbers and separators between words;
    and characters that follow one of the two before them in the alphabet."""
    harmless = bytearray(len(text))
    for part in _PART.finditer(text):
        start, end = part.span()
        if text[start].isalpha():
            start = start + 2 if _SPOKEN.fullmatch(part.group()) else end
        harmless[start:end] = b"\1" * (end - start)
    codes = text.encode("ascii")
    for i, (before, last, c) in enumerate(zip(codes, codes[1:], codes[2:]), 2):
        if c - last == 1 or c - before == 1:
            harmless[i] = 1
    return list(accumulate(harmless, initial=0))


def random_window(text: str, members: frozenset[str], least: float, window: int = WINDOW, harmless: Sequence[int] | None = None, excuse: float = 1.0) -> bool:
    """Whether some ``window`` consecutive characters, all ``members``, have at
    least that entropy, and less than the share ``excuse`` of them is
    ``harmless`` (running counts). With counts n the entropy is
    log2(window) - sum(n * log2(n)) / window."""
    most = (math.log2(window) - least) * window + 1e-9
    counts: dict[str, int] = {}
    total, start = 0.0, 0
    for i, c in enumerate(text):
        if c not in members:
            counts, total, start = {}, 0.0, i + 1
            continue
        n = counts.get(c, 0)
        total += _TERM[n + 1] - _TERM[n]
        counts[c] = n + 1
        if i - start == window:
            gone = text[start]
            n = counts[gone]
            total += _TERM[n - 1] - _TERM[n]
            counts[gone] = n - 1
            start += 1
        if i - start == window - 1 and total <= most and (harmless is None or harmless[i + 1] - harmless[start] < excuse * window):
            return True
    return False


def _unknown_strings(text: str, known: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Parts of the candidate strings that none of the sorted ``known`` spans
    covers. Strings and spans are walked along together."""
    place = covered = 0
    for m in CANDIDATE.finditer(text):
        start, end = max(m.start(), covered), m.end()
        while place < len(known) and known[place][0] < end:
            a, b = known[place]
            if start < a:
                yield start, a
            covered = max(covered, b)
            start = max(start, b)
            place += 1
        if start < end:
            yield start, end


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret in a text, by start and then in the
    order of the kinds: assign, access, hex, entropy. Places count code
    points; ends are exclusive."""
    if not text:
        return []
    found = []
    for rank, (kind, pattern, group, least) in enumerate(KNOWN_FORMS):
        for m in (_LONG_HEX if kind == "hex" else pattern).finditer(text):
            if m.end(group) - m.start(group) >= least:
                found.append((m.start(), rank, kind, m.end()))
    known = sorted((start, end) for start, _, _, end in found)
    for start, end in _unknown_strings(text, known):
        string = text[start:end]
        if len(string) < SHORTEST or any(p.fullmatch(string) for p in ALLOWED):
            continue
        window, harmless = min(len(string), WINDOW), harmless_upto(string)
        if any(random_window(string, members, least[window - SHORTEST], window, harmless, excuse) for _, members, least, excuse in CLASSES):
            found.append((start, len(KNOWN_FORMS), "entropy", end))
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def scan_secrets(docs: DataFrame, text_column: str = "text", into: str = "secrets") -> DataFrame:
    """All rows and columns of ``docs`` and ``into``: an array of (kind, start,
    end) for the secrets of the whole text; empty for a null or clean text. A
    column that is already called ``into`` is replaced."""

    @F.pandas_udf("array<struct<kind: string, start: int, end: int>>")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(t)] for t in texts], dtype=object)

    return docs.withColumn(into, scan(text_column))


def redact_secrets(docs: DataFrame, text_column: str = "text", mark: str = "[secret]") -> DataFrame:
    """The rows of ``docs`` with every secret in the text replaced by ``mark``
    (overlapping secrets by one mark). Texts without secrets, null ones too,
    stay as they are."""

    @F.pandas_udf("string")
    def redact(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(lambda text: _without(text, mark), na_action="ignore")

    return docs.withColumn(text_column, redact(text_column))


def _without(text: str, mark: str) -> str:
    parts, at = [], 0
    for _, start, end in find_secrets(text):
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]])
