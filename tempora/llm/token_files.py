"""Token ids of a corpus as compact binary blocks in document order.

The documents are dealt to shards by ranges of their ids. Within a shard,
consecutive documents share a block, a row with the coded ids of all of them
and their lengths. Blocks are stored as Parquet, so Spark's own commit decides
what a lost or repeated task leaves behind, on any file system. Where a document
starts in the whole corpus follows from the sizes of the shards before its own.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tempora.llm import simple8b

WORD_END = "</w>"
#: Texts of these characters alone are split here as the tokenizer splits them.
PLAIN = re.compile(r"[\t-\r -~À-ÖØ-öø-ÿ]*")
#: What stands alone in lower-case plain text besides runs of letters: digits,
#: short forms such as 's, and runs of other characters.
ALONE = re.compile(r"[!-/:-@\[-`{-~](?:(?<=')(?:s|t|re|ve|m|ll|d)|[!-/:-@\[-`{-~]*)|[0-9]")
BREAKS = "\t\n\v\f\r"
#: A block is closed once it has this many ids.
BLOCK_IDS = 1 << 18


def byte_characters() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class WordTokenizer:
    """Token ids of a vocabulary file with word ends, which drops white space.
    A special token written in a text keeps its own id.

    Plain texts take a faster library without word ends. There a blank after
    each word stands for its end, and tokens that end a word end with a blank.
    """

    def __init__(self, content: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.exact = Tokenizer.from_str(content)
        self.special = re.compile("|".join(re.escape(t.content) for t in self.exact.get_added_tokens_decoder().values()) or "(?!)")
        byte_of = byte_characters()
        vocabulary = self.exact.get_vocab(with_added_tokens=False)
        ranks = {bytes(byte_of[c] for c in word.removesuffix(WORD_END)) + b" " * word.endswith(WORD_END): i for word, i in vocabulary.items()}
        self.fast = tiktoken.Encoding("word-bpe", pat_str=r"\S+ ", mergeable_ranks=ranks, special_tokens={})

    def ids(self, text: str, *end: int) -> np.ndarray:
        """Token ids of a text, followed by those in ``end``."""
        if PLAIN.fullmatch(text) and not self.special.search(text):
            plain = text.lower()
            for c in BREAKS:
                plain = plain.replace(c, " ")
            found = self.fast.encode_ordinary(ALONE.sub(r" \g<0> ", plain) + " ")
        else:
            found = self.exact.encode(text, add_special_tokens=False).ids
        # An array takes the numbers of a list faster than numpy does.
        return np.frombuffer(array("I", [*found, *end]), dtype=np.uint32)


def write_token_ids(docs: DataFrame, path: str, tokenizer_file: str | None = None, end_id: int = 1, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Write the token ids of whole texts to the new folder ``path``, in
    ascending order of ``id_column`` (nulls first; rows with equal ids in an
    order that depends on their texts only).

    Each document ends with ``end_id``; a null or empty text is just that. A
    special token written in a text keeps its own id. Other columns are not
    looked at; an empty table gives a folder without blocks. ``tokenizer_file``
    defaults to ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        content = f.read()
    key = docs.schema[id_column].dataType.simpleString()

    def code(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer, shard, start = WordTokenizer(content), TaskContext.get().partitionId(), 0
        for ids, parts in _blocks(tokenizer, batches, end_id):
            values = np.concatenate(parts)
            words, offsets = simple8b.encode(values)
            yield pd.DataFrame({"shard": [shard], "first": [start], "n_ids": [len(values)], "ids": [ids], "lengths": [[len(p) for p in parts]], "offsets": [offsets], "words": [words.astype("<u8").tobytes()]})
            start += len(values)

    own = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    order = ["id", F.xxhash64("text")]
    dealt = own.repartitionByRange(*order).sortWithinPartitions(*order)
    dealt.mapInPandas(code, f"shard int, first long, n_ids long, ids array<{key}>, lengths array<long>, offsets array<long>, words binary").write.parquet(path)


def _blocks(tokenizer: WordTokenizer, batches: Iterator[pd.DataFrame], end_id: int) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Ids and token ids of the documents of one block after the other."""
    ids, parts, size = [], [], 0
    for batch in batches:
        keys = batch["id"].astype(object).where(batch["id"].notna(), None)
        for key, text in zip(keys, batch["text"], strict=True):
            ids.append(key)
            parts.append(tokenizer.ids(text or "", end_id))
            size += len(parts[-1])
            if size >= BLOCK_IDS:
                yield ids, parts
                ids, parts, size = [], [], 0
    if ids:
        yield ids, parts


def read_token_ids(spark: SparkSession, path: str, id_column: str = "doc_id") -> DataFrame:
    """The documents of a folder that ``write_token_ids`` wrote: the id column,
    start (ids of all documents before it), n_tokens and token_ids (binary,
    little-endian unsigned 32-bit numbers)."""
    blocks = spark.read.parquet(path)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each shard.
    shards = blocks.groupBy("shard").agg(F.sum("n_ids").alias("n")).select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    key = blocks.schema["ids"].dataType.elementType.simpleString()

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                values = simple8b.decode(np.frombuffer(row.words, dtype="<u8"), row.offsets, row.n_ids).astype("<u4")
                ends = np.cumsum(row.lengths)
                starts = ends - row.lengths
                yield pd.DataFrame({id_column: row.ids, "start": row.base + row.first + starts, "n_tokens": row.lengths, "token_ids": [values[a:b].tobytes() for a, b in zip(starts, ends, strict=True)]})

    return blocks.join(shards, "shard").mapInPandas(decode, f"`{id_column}` {key}, start long, n_tokens long, token_ids binary")
