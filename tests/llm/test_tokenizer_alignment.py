import hashlib
import os
from collections import Counter
from functools import cache, reduce

import numpy as np
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tempora.llm import tokenizer_alignment
from tempora.llm.tokenizer_alignment import Aligner, align_tokenizers


def path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def aligner() -> Aligner:
    with open(path("byte_bpe_50k.json"), encoding="utf-8") as f, open(path("piece_bpe_32k.model"), "rb") as g:
        return Aligner(f.read(), g.read())


@cache
def tokenizers() -> tuple:
    first = Tokenizer.from_file(path("byte_bpe_50k.json"))
    first.encode_special_tokens = True
    return first, sentencepiece.SentencePieceProcessor(model_file=path("piece_bpe_32k.model"))


def plain_groups(text: str | None) -> list[tuple[list[int], list[int]]]:
    """Groups found by comparing every two places at which tokens end."""
    if not text or "▁" in text:
        return []
    first, second = tokenizers()
    a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
    bytes_a = [first.decode([i]).encode() if "�" not in first.decode([i]) else b"?" * len(first.id_to_token(i)) for i in a]
    bytes_b = [b"?" if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
    ends_a, ends_b = np.cumsum([len(x) for x in bytes_a]), np.cumsum([len(x) for x in bytes_b])
    edges = [0, *(e for e in ends_a if e in ends_b)]
    return [([i for i, e in zip(a, ends_a, strict=True) if x < e <= y], [i for i, e in zip(b, ends_b, strict=True) if x < e <= y]) for x, y in zip(edges, edges[1:], strict=False)]


def written(groups: list[tuple[list[int], list[int]]]) -> str:
    return ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)


PARTS = st.sampled_from([" ", "  ", "\n", "\n\n", "\t", "word", "Überraschung", "don't", "42", "日本", "🙂", "...", "<|endoftext|>", "<s>", "aaaaaaaaaaaa", "\x85"])
TEXTS = st.lists(PARTS, min_size=1, max_size=25).map("".join)


@settings(deadline=None)
@given(TEXTS)
def test_groups_equal_a_plain_comparison(text):
    assert aligner().documents([text])[0].listed == written(plain_groups(text))


@settings(deadline=None)
@given(TEXTS, st.lists(st.integers(0, 200), max_size=6), st.randoms())
def test_ranges_cut_anywhere_join_in_any_bracketing(text, cuts, random):
    whole = " " + text
    edges = [0, *sorted({min(c, len(whole)) for c in cuts}), len(whole)]
    parts = [aligner().fragment(whole[a:b]) for a, b in zip(edges, edges[1:], strict=False)]
    while len(parts) > 1:
        i = random.randrange(len(parts) - 1)
        parts[i : i + 2] = [aligner().join(parts[i], parts[i + 1])]
    found, wanted = aligner().whole(parts[0]), aligner().documents([text])[0]
    assert found[:6] == wanted[:6]
    assert dict(zip(found.pairs, found.times, strict=True)) == dict(zip(wanted.pairs, wanted.times, strict=True))


def test_large_groups_count_the_same(monkeypatch):
    text = "Überraschung 日本語🙂 aaaaaaaaaaaaaaaaaaaa"
    wanted = aligner().documents([text])[0]
    monkeypatch.setattr(tokenizer_alignment, "LARGE_GROUP", 1)
    found = aligner().documents([text])[0]
    assert found[:6] == wanted[:6] and (found.pairs == wanted.pairs).all() and (found.times == wanted.times).all()


def test_corpus_counts(spark, monkeypatch):
    # Made-up texts; most are longer than the range set here.
    texts = ["The cat sat on the mat.\nThe end", "The cat", None, "", "not ▁ given back", "Straße  日本語 " * 9, "x" * 300, "The cat", " "]
    monkeypatch.setattr(tokenizer_alignment, "RANGE", 10)
    rows = [(7 if i > 6 else i or None, text, "clash") for i, text in enumerate(texts)]
    found = align_tokenizers(spark.createDataFrame(rows, "doc_id long, text string, block string"))
    groups = [plain_groups(text) for text in texts]
    links = [Counter((a, b) for ones, others in g for a in ones for b in others) for g in groups]
    holders = reduce(Counter.__add__, (Counter(x.keys()) for x in links))
    best = {a: max(n for (other, _), n in holders.items() if other == a) for a, _ in holders}
    wanted = [
        (row[0], sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), sum(x.values()), sum(n for k, n in x.items() if holders[k] == best[k[0]]), sum(n * holders[k] for k, n in x.items()), hashlib.sha256(written(g).encode()).hexdigest() if g else "")
        for row, g, x in zip(rows, groups, links, strict=True)
    ]
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, wanted))


def test_no_documents(spark):
    assert align_tokenizers(spark.createDataFrame([], "doc_id long, text string")).collect() == []
