"""Chat logs as training text, without repeated snapshots.

A chat service that logs the whole conversation at every turn leaves many
conversations that are the beginning of a longer one. Every beginning of every
conversation gets a rolling hash: the sum of the hashes of its turns, each
taken together with its place. A conversation whose own hash is the hash of a
proper beginning of another one is dropped; of equal ones the smallest id
stays. Only hashes are shuffled for this. The rest is rendered.

A conversation is handled in chunks of turn numbers, so that a very long one
is spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tempora.llm.shared_files import settled

TURNS_PER_CHUNK = 1000
_HASH_SPACE = 1 << 40
KEY = ["length", "hash_a", "hash_b"]


def _turns(log: DataFrame) -> DataFrame:
    chunk = F.floor(F.coalesce("turn", F.lit(-1)) / TURNS_PER_CHUNK)
    return log.select("conv_id", "turn", "role", "text").where("conv_id is not null").withColumn("chunk", chunk)


def prefix_hashes(log: DataFrame) -> DataFrame:
    """``conv_id``, ``length``, ``hash_a``, ``hash_b``, ``last``: one row for
    each beginning of each conversation; ``last`` marks the whole."""
    # A null is not an empty text, and the role must not run into the text.
    content = F.struct(F.col("role").isNull(), F.col("text").isNull(), "role", F.lit("|"), "text")
    turns = _turns(log).select("conv_id", "chunk", "turn", F.xxhash64(content).alias("a"), F.xxhash64(F.lit("second"), content).alias("b")).distinct()
    inside = Window.partitionBy("conv_id", "chunk").orderBy("turn", "a", "b")
    before = Window.partitionBy("conv_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    sizes = turns.groupBy("conv_id", "chunk").agg(F.count("*").alias("n"))
    bases = sizes.select("conv_id", "chunk", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"), F.sum("n").over(Window.partitionBy("conv_id")).alias("turns"))
    placed = turns.withColumn("place", F.row_number().over(inside)).join(bases, ["conv_id", "chunk"]).withColumn("place", F.col("place") + F.col("base"))
    named = [F.pmod(F.xxhash64("place", h), F.lit(_HASH_SPACE)).alias(h) for h in ("a", "b")]
    hashed = placed.select("conv_id", "chunk", "place", "turns", *named)
    sums = hashed.groupBy("conv_id", "chunk").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    starts = sums.select("conv_id", "chunk", *[F.coalesce(F.sum(h).over(before), F.lit(0)).alias(f"start_{h}") for h in ("a", "b")])
    rolling = Window.partitionBy("conv_id", "chunk").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    summed = hashed.select("conv_id", "chunk", "place", "turns", *[F.sum(h).over(rolling).alias(h) for h in ("a", "b")]).join(starts, ["conv_id", "chunk"])
    return summed.select(
        "conv_id", F.col("place").alias("length"), (F.col("a") + F.col("start_a")).alias("hash_a"),
        (F.col("b") + F.col("start_b")).alias("hash_b"), (F.col("place") == F.col("turns")).alias("last"),
    )


def maximal_conversations(log: DataFrame) -> DataFrame:
    """``conv_id`` and ``length`` of the conversations that are not the
    beginning of another one, one of each set of equal ones."""
    beginnings = settled(prefix_hashes(log), "beginnings")
    wholes = beginnings.where("last").groupBy(*KEY).agg(F.min("conv_id").alias("conv_id"))
    inner = beginnings.where("not last").select(*KEY).distinct()
    return wholes.join(inner, KEY, "left_anti").select("conv_id", "length")


def format_chats(log: DataFrame) -> DataFrame:
    """The maximal conversations of a log (conv_id, turn, role, text; other
    columns are not looked at) as marked-up text.

    One row per part: conv_id, part, n_turns, text. A part holds the turns of
    one thousand turn numbers, so nearly every conversation has one part,
    number 0. Turns stand in the order of turn, null first, then role and
    text. Repeated rows count once. Rows without conv_id belong to no
    conversation and are left out. A null text is rendered empty, a null role
    as ``unknown``. Text that looks like a mark gets a blank inside. An empty
    log gives an empty result.
    """
    kept = maximal_conversations(log).select("conv_id")
    turns = _turns(log).join(kept, "conv_id", "left_semi").distinct()
    in_order = F.array_sort(F.collect_list(F.struct(F.coalesce("turn", F.lit(-1)).alias("turn"), F.coalesce("role", F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))))

    def plain(text):
        return F.replace(text, F.lit("<|"), F.lit("< |"))

    rendered = F.transform("turns", lambda t: F.concat(F.lit("<|im_start|>"), plain(t["role"]), F.lit("\n"), plain(t["text"]), F.lit("<|im_end|>\n")))
    parts = turns.groupBy("conv_id", "chunk").agg(in_order.alias("turns"))
    return parts.select("conv_id", F.greatest("chunk", F.lit(0)).alias("part"), F.size("turns").cast("long").alias("n_turns"), F.array_join(rendered, "").alias("text"))
