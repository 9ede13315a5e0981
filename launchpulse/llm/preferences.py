"""Preference examples for training on pairs of conversations, one chosen and one rejected.

The turns that both have in common from the start are rendered once, as the
prompt. What follows in each is a completion in segments, of which only the
assistant's count in training.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def shared_prompts(pairs: DataFrame) -> DataFrame:
    """``pair_id``, ``prompt``, ``chosen`` and ``rejected`` for each usable pair: the shared first turns, and what follows in each.

    ``pairs`` has ``pair_id`` and the whole conversations ``chosen`` and
    ``rejected``, arrays of ``role`` and ``text``. Roles and texts must agree exactly
    to be shared. A pair is usable if nothing in it is NULL and both
    conversations go on after the prompt with a turn of the ``assistant``; other pairs
    give no row. Rows with the same ``pair_id`` are copies and count once; rows
    without one are copies if their conversations are equal.
    """
    content = F.struct(F.xxhash64("chosen", "rejected").alias("a"), F.xxhash64("rejected", "chosen").alias("b"))
    one = (pairs.select("pair_id", "chosen", "rejected", F.when(F.col("pair_id").isNull(), content).alias("content"))
           .dropDuplicates(["pair_id", "content"]))
    whole = lambda side: F.forall(side, lambda t: t["role"].isNotNull() & t["text"].isNotNull())
    parts_at = F.array_position(F.zip_with("chosen", "rejected", lambda a, b: a.eqNullSafe(b)), F.lit(False)).cast("int")
    answers = lambda side: F.get(side, F.col("at") - 1)["role"] == "assistant"
    rest = lambda side: F.slice(side, F.col("at"), F.size(side)).alias(side)
    return (one.where(whole("chosen") & whole("rejected")).withColumn("at", parts_at).where("at > 0")
            .where(answers("chosen") & answers("rejected"))
            .select("pair_id", F.slice("chosen", F.lit(1), F.col("at") - 1).alias("prompt"), rest("chosen"), rest("rejected")))


def preference_turns(pairs: DataFrame) -> DataFrame:
    """One row per turn of each usable pair: its ``part`` and ``turn``, the place in its whole conversation from 0."""
    def turns(part: str, after: Column) -> Column:
        return F.transform(part, lambda t, i: F.struct(F.lit(part).alias("part"), (i + after).cast("long").alias("turn"), t["role"].alias("role"), t["text"].alias("text")))

    prompt = F.size("prompt")
    every = F.concat(turns("prompt", F.lit(0)), turns("chosen", prompt), turns("rejected", prompt))
    return shared_prompts(pairs).select("pair_id", F.inline(every))


def rendered(turn: Column) -> Column:
    """A turn between markers that name its role.

    Markers in a role or text get a backslash, and one more if they have some
    already, so that no text can end its turn or forge another, and none is lost.
    """
    plain = lambda text: F.regexp_replace(text, r"<(\\*)\|im_", r"<$1\\|im_")
    return F.concat(F.lit("<|im_start|>"), plain(turn["role"]), F.lit("\n"), plain(turn["text"]), F.lit("<|im_end|>\n"))


def preference_examples(pairs: DataFrame) -> DataFrame:
    """``pair_id``, ``prompt``, ``prompt_turns``, ``chosen`` and ``rejected`` for each usable pair.

    The completions are arrays of ``text`` and ``trained``. Pairs are as :func:`shared_prompts` takes them.
    """
    def completion(side: str) -> Column:
        return F.transform(side, lambda t: F.struct(rendered(t).alias("text"), (t["role"] == "assistant").alias("trained"))).alias(side)

    return shared_prompts(pairs).select("pair_id", F.array_join(F.transform("prompt", rendered), "").alias("prompt"),
                                        F.size("prompt").alias("prompt_turns"), completion("chosen"), completion("rejected"))
