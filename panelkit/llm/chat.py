"""Chat transcripts for training, from logs that saved a conversation again after every turn.

Such a log holds each conversation many times, every time a little longer. Each turn gets a
hash of all turns up to it, and a conversation whose last hash also occurs inside a longer one
is a snapshot of it: an anti-join leaves only the conversations that no other one continues.
Of equal conversations the one with the smallest id stays. What is left is rendered.

All steps are DataFrame functions, and none gathers a conversation in one task: turns are
numbered, hashed and rendered in blocks, and only sums of blocks are added up by conversation.
A transcript of more than BLOCK turns therefore has several parts, to be read in order.

Turns are ordered by their number; a null number comes first, and equal numbers are ordered
by role and text. A null role is "unknown" and a null text empty. Rows without a conversation
id form one conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.session import checkpoint_root

BLOCK = 500
BEGIN, END = "<|im_start|>", "<|im_end|>"


def with_prefix_hashes(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                       text: str = "text") -> DataFrame:
    """(conversation, block, position, role, text, prefix, last): ``position`` counts from 1, ``prefix`` is the hash up to here."""
    rows = turns.select(F.struct(F.col(conversation).alias("id")).alias("conversation"),
                        F.floor(F.coalesce(F.col(turn), F.lit(-1)) / BLOCK).alias("block"), F.col(turn).alias("turn"),
                        F.coalesce(F.col(role), F.lit("unknown")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    inside = Window.partitionBy("conversation", "block").orderBy("turn", "role", "text")
    rows = rows.withColumn("place", F.row_number().over(inside))
    by_conversation = Window.partitionBy("conversation")
    before = by_conversation.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)

    sizes = (rows.groupBy("conversation", "block").agg(F.count("*").alias("n"))
             .select("conversation", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"),
                     F.sum("n").over(by_conversation).alias("length")))
    rows = rows.join(sizes, ["conversation", "block"]).withColumn("position", F.col("earlier") + F.col("place"))
    # The position is part of a turn's hash, so the exclusive or of several depends on their order.
    rows = rows.withColumn("own", F.xxhash64("position", "role", "text")).checkpoint()
    hashes = (rows.groupBy("conversation", "block").agg(F.bit_xor("own").alias("all"))
              .select("conversation", "block", F.coalesce(F.bit_xor("all").over(before), F.lit(0)).alias("so_far")))
    running = F.bit_xor("own").over(Window.partitionBy("conversation", "block").orderBy("position")
                                    .rowsBetween(Window.unboundedPreceding, 0))
    return (rows.withColumn("running", running).join(hashes, ["conversation", "block"])
            .select("conversation", "position", "role", "text", F.col("running").bitwiseXOR(F.col("so_far")).alias("prefix"),
                    (F.col("position") == F.col("length")).alias("last")))


def maximal(hashed: DataFrame) -> DataFrame:
    """(conversation): those that no longer one continues, one of each group of equal ones."""
    ends = hashed.where("last").groupBy("position", "prefix").agg(F.min("conversation").alias("conversation"))
    inner = hashed.where("not last").select("position", "prefix").distinct()
    return ends.join(inner, ["position", "prefix"], "left_anti").select("conversation")


def rendered(role: Column, text: Column) -> Column:
    """One turn in chat markup; markers inside the text are broken up, so that it can't end its turn."""
    plain = F.regexp_replace(text, r"<\|(im_start|im_end)\|>", "< |$1| >")
    return F.concat(F.lit(BEGIN), role, F.lit("\n"), plain, F.lit(END + "\n"))


def transcripts(turns: DataFrame, **columns: str) -> DataFrame:
    """(conv_id, part, n_turns, text) of all maximal conversations."""
    checkpoint_root(turns.sparkSession)
    hashed = with_prefix_hashes(turns, **columns).checkpoint()
    kept = hashed.join(maximal(hashed), "conversation", "left_semi")
    pieces = kept.select("conversation", F.floor((F.col("position") - 1) / BLOCK).cast("int").alias("part"), "position",
                         rendered(F.col("role"), F.col("text")).alias("piece"))
    parts = pieces.groupBy("conversation", "part").agg(
        F.count("*").alias("n_turns"), F.sort_array(F.collect_list(F.struct("position", "piece"))).alias("pieces"))
    return parts.select(F.col("conversation.id").alias("conv_id"), "part", "n_turns", F.array_join("pieces.piece", "").alias("text"))
