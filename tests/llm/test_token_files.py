import os

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tempora.llm import simple8b
from tempora.llm.token_files import read_token_ids, write_token_ids

VALUES = st.one_of(st.just(0), st.integers(0, 1), st.integers(0, 5000), st.integers(0, 2**60 - 1))


@given(st.lists(st.tuples(VALUES, st.integers(1, 300)), max_size=12), st.data())
def test_codes_are_read_back_whole_and_in_part(runs, data):
    values = np.repeat(np.array([v for v, _ in runs], dtype=np.uint64), [n for _, n in runs])
    words, offsets = simple8b.encode(values)
    assert (simple8b.decode(words, offsets, len(values)) == values).all()
    first = data.draw(st.integers(0, len(values)))
    last = data.draw(st.integers(first, len(values)))
    assert (simple8b.decode(words, offsets, len(values), first, last) == values[first:last]).all()


def test_frames_can_be_read_alone():
    values = np.random.default_rng(1).integers(0, 49408, 5 * simple8b.FRAME + 7).astype(np.uint64)
    words, offsets = simple8b.encode(values)
    assert len(offsets) == 6 and len(words) < len(values) / 2.9
    a, b = simple8b.FRAME - 2, 2 * simple8b.FRAME + 3
    assert (simple8b.decode(words, offsets, len(values), a, b) == values[a:b]).all()


# Made-up texts, some with characters and special tokens that need care.
TEXTS = ["Hello, don't   STOP\t42 times!", "", None, "<|endoftext|>x <|startoftext|>", "Ça va? ΑΣ Σ. ①² é 日本語 \x1f\x85 ½x", "I'll've'S a''s _a_b_", " \n ", "long " * 70_000, "x" * 5000]


def test_documents_are_read_back_in_order(spark, tmp_path):
    ids = [5, 3, None, 9, -1, 7, 7, 2, 4]
    docs = spark.createDataFrame(list(zip(ids, TEXTS, ids, strict=True)), "doc_id long, text string, shard int").repartition(3)
    write_token_ids(docs, f"file://{tmp_path}/ids")
    found = sorted(read_token_ids(spark, f"file://{tmp_path}/ids").collect(), key=lambda r: r.start)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    wanted = {}
    for i, text in zip(ids, TEXTS, strict=True):
        wanted.setdefault(i, []).append([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1])
    start = 0
    for row in found:
        token_ids = np.frombuffer(row.token_ids, dtype="<u4").tolist()
        wanted[row.doc_id].remove(token_ids)
        assert (row.start, row.n_tokens) == (start, len(token_ids))
        start += row.n_tokens
    assert [r.doc_id for r in found] == sorted(ids, key=lambda i: (i is not None, i or 0))


@pytest.mark.parametrize("kind", ["long", "string"])
def test_no_documents(spark, tmp_path, kind):
    write_token_ids(spark.createDataFrame([], f"doc_id {kind}, text string"), f"file://{tmp_path}/ids")
    assert read_token_ids(spark, f"file://{tmp_path}/ids").collect() == []
