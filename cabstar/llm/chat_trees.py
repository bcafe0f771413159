"""Format conversations for training, with shared beginnings written once.

Conversations that start with the same turns form a tree. Each turn of a tree is
written once, parents before children and one branch after the other. Every turn
carries the position it has in its own conversation and the stretches of the tree
that hold its ancestors, which are all it may attend to. Lengths, positions and
offsets count characters.

A turn is written as ``<|turn|>role<|text|>text<|end|>``. Control strings inside roles
and texts get a backslash after their first character, and one more if some are there
already, so that they lose their meaning and can be restored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabstar.llm.common import running_totals, saved

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
# Strings that chat templates and tokenizers treat as control marks.
CONTROL_STRINGS = (TURN, TEXT, END, "<s>", "</s>", "[INST]", "[/INST]", "<|im_start|>", "<|im_end|>", "<|endoftext|>")
_RESTS = "|".join("".join(f"\\x{ord(c):02x}" for c in mark[1:]) for mark in CONTROL_STRINGS)
TRAINED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    """The text with every control string broken up."""
    return F.regexp_replace(text, rf"([<\[])(\\*)({_RESTS})", r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    """Undo :func:`escaped`."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*)({_RESTS})", "$1$2$3")


def conversation_turns(turns: DataFrame) -> DataFrame:
    """One row per turn with its written form and the key of its place in the tree.

    The key digests all turns up to this one; ``parent`` is that of the turn before.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    ordered = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = ordered.rowsBetween(Window.unboundedPreceding, 0)
    placed = turns.select("conv_id", "turn", role.alias("role"), text.alias("text")).withColumn(
        "depth", F.row_number().over(ordered))
    # Hashes that include the depth make the combined key depend on the order.
    digests = [F.bit_xor(F.xxhash64(F.lit(seed), "depth", "role", "text")).over(so_far) for seed in (1, 2)]
    written = F.concat(F.lit(TURN), escaped(F.col("role")), F.lit(TEXT), escaped(F.col("text")), F.lit(END))
    return (placed.withColumn("key", F.concat_ws(":", "depth", *digests))
            .withColumn("parent", F.lag("key").over(ordered))
            .withColumn("written", written).withColumn("length", F.length("written").cast("long")).drop("text"))


def chat_trees(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Write the conversations of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) as trees.

    Returns two tables. The first has one row per turn of a tree: ``tree``, ``key``,
    ``offset`` in the tree, ``position`` in its conversations, ``written``, the stretch
    ``loss_start`` to ``loss_end`` of ``written`` to train on (assistant texts, else NULL)
    and ``ancestors``, the (``start``, ``end``) stretches of the tree to attend to. The
    second lists, for each conversation, the ``key`` of its turns by ``depth``.

    Turns run in the order of ``turn``, ties by role and text. A NULL role or text is an
    empty one, repeated rows are turns of their own, and empty input gives empty tables.
    Other columns are ignored. Neither one conversation nor one shared beginning has to
    fit into a task.
    """
    rows = saved(conversation_turns(turns), "chat-turns")
    path = rows.select("conv_id", "depth", "key", "parent", "length")
    nodes = rows.groupBy("key").agg(
        F.min("conv_id").alias("owner"), F.first("parent").alias("parent"), F.first("length").alias("length"),
        F.first("role").alias("role"), F.first("written").alias("written"))
    # Each turn of a tree is counted in one of its conversations. What a conversation
    # counts from some depth on is its part of the branch that begins there.
    onward = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(0, Window.unboundedFollowing)
    owned = path.join(nodes.select("key", "owner"), "key").withColumn(
        "part", F.sum(F.when(F.col("conv_id").eqNullSafe(F.col("owner")), F.col("length")).otherwise(0)).over(onward))
    branches = saved(owned.groupBy("key", "parent").agg(F.sum("part").alias("size"))
                     .withColumn("bucket", F.pmod(F.xxhash64("key"), F.lit(4096))), "chat-branches")
    siblings = running_totals(branches.where("parent IS NOT NULL"), ["parent"], "bucket", ["key"], F.col("size"),
                              "skipped", "all_sizes")
    down = Window.partitionBy("conv_id").orderBy("depth")
    before = down.rowsBetween(Window.unboundedPreceding, -1)
    position = F.coalesce(F.sum("length").over(before), F.lit(0))
    # Going down a conversation, the offset grows by the turns passed and the branches skipped.
    skipped = F.sum(F.coalesce("skipped", F.lit(0))).over(down.rowsBetween(Window.unboundedPreceding, 0))
    walked = (path.join(siblings.select("key", "skipped"), "key", "left")
              .withColumn("tree", F.first("key").over(down)).withColumn("position", position)
              .withColumn("offset", F.col("position") + skipped))
    # A stretch of ancestors ends only where branches were skipped.
    starts = F.when((F.col("depth") == 1) | (F.col("skipped") > 0), F.struct("offset", "position"))
    walked = walked.withColumn("stretches", F.collect_list(starts).over(before))
    places = walked.groupBy("key").agg(*(F.first(c).alias(c) for c in ("tree", "offset", "position", "stretches")))
    after = F.expr("transform(stretches, (s, i) -> named_struct('start', s.offset, 'end', "
                   "s.offset + coalesce(try_element_at(stretches, i + 2).position, position) - s.position))")
    loss_end = F.when(F.col("role") == TRAINED_ROLE, F.col("length") - len(END))
    loss_start = F.when(F.col("role") == TRAINED_ROLE, F.lit(len(TURN + TRAINED_ROLE + TEXT)).cast("long"))
    trees = nodes.join(places, "key").select(
        "tree", "key", "offset", "position", "written", loss_start.alias("loss_start"), loss_end.alias("loss_end"),
        after.alias("ancestors"))
    return trees, path.select("conv_id", "depth", "key")


def read_back(trees: DataFrame, paths: DataFrame) -> DataFrame:
    """The conversations' turns from their trees: ``conv_id``, ``depth``, ``role``, ``text``,
    ``trained`` (the text under the loss mask, else NULL), ``length`` as written, and the
    turn's place: ``tree``, ``offset``, ``position`` and ``ancestors``."""
    parts = F.split(F.substring("written", len(TURN) + 1, 1 << 30), r"<\|text\|>", 2)
    text = F.expr(f"substring(parts[1], 1, length(parts[1]) - {len(END)})")
    trained = F.expr("substring(written, int(loss_start) + 1, int(loss_end - loss_start))")
    return paths.join(trees, "key").withColumn("parts", parts).select(
        "conv_id", "depth", unescaped(F.col("parts")[0]).alias("role"), unescaped(text).alias("text"),
        unescaped(trained).alias("trained"), F.length("written").cast("long").alias("length"),
        "tree", "offset", "position", "ancestors")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Checksums per conversation of what :func:`read_back` returns, taken turn by turn.

    ``placed_turns`` counts the turns whose tree is that of the first turn, whose position
    follows the turns before and whose ancestors are exactly these turns. It is ``n_turns``
    if the trees are right.
    """

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state = None, None
        for batch in batches:
            done = []
            for row in batch.itertuples():
                if state is None or row.conv_id != current:
                    if state:
                        done.append(finish(current, state))
                    current, state = row.conv_id, [0, hashlib.sha256(), 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                    tree, passed = row.tree, []
                state[0] += 1
                state[1].update(f"{row.role}\n{row.text}\n".encode())
                if row.trained is not None:
                    state[2] += len(row.trained)
                    state[3].update(row.trained.encode())
                state[5].update(f"{row.tree} {row.offset} {row.position} {row.ancestors}\n".encode())
                before = ",".join(f"{start}-{end}" for start, end in passed)
                state[6] += (row.tree, row.position, row.ancestors) == (tree, state[4], before)
                state[4] += row.length
                # Turns that follow each other in the tree are one stretch.
                start = passed.pop()[0] if passed and passed[-1][1] == row.offset else row.offset
                passed.append((start, row.offset + row.length))
            yield pd.DataFrame(done, columns=columns)
        if state:
            yield pd.DataFrame([finish(current, state)], columns=columns)

    def finish(conv_id, state) -> tuple:
        return (conv_id, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4],
                state[5].hexdigest(), state[6])

    columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "places_sha256",
               "placed_turns"]
    stretches = F.expr("concat_ws(',', transform(ancestors, s -> concat(s.start, '-', s.end)))")
    in_order = (turns.where("conv_id IS NOT NULL").withColumn("ancestors", stretches)
                .repartition("conv_id").sortWithinPartitions("conv_id", "depth"))
    return in_order.mapInPandas(digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                        "loss_sha256 string, formatted_chars long, places_sha256 string, placed_turns long")
