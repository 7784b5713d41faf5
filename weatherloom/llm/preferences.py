"""Training data from preference pairs of conversations.

A pair is one conversation with a chosen and a rejected continuation.  The
turns that both sides share from the start are the prompt, written once; what
follows on each side is a completion.  Only the assistant's turns after the
prompt are trained on; all other text is masked.

The result is one row per turn, so a very long conversation is never gathered
in one place: the shared length of a pair is a minimum over its turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weatherloom.llm.texts import whole_text

TURN = "<|{role}|>\n{text}\n<|end|>\n"


def _rendered() -> Column:
    before, between, after = TURN.replace("{text}", "{role}").split("{role}")
    role = F.coalesce("role", F.lit("unknown"))
    return F.concat(F.lit(before), role, F.lit(between), whole_text(), F.lit(after))


def format_pairs(turns: DataFrame) -> DataFrame:
    """Prompt and completions of preference pairs, turn by turn.

    ``turns`` has ``pair_id, side`` (chosen or rejected), ``turn, role, text``.
    Returns ``pair_id, part`` (prompt, chosen or rejected), ``turn, place``
    (among rows with one turn number), ``content``, the rendered turn, and
    ``trained``.

    Repeated rows count once.  Where different rows share a turn number, the
    turn is common only if both sides have the same rows.  A missing role is
    written as unknown, a missing text as empty.  A pair whose sides are equal
    is all prompt, and one with a single side has no prompt.  Rows without a
    pair, side or turn are left out.
    """
    known = turns.dropna(subset=["pair_id", "side", "turn"]).where(F.col("side").isin("chosen", "rejected"))
    rendered = known.select("pair_id", "side", "turn", "role", _rendered().alias("content"))
    rows = rendered.groupBy("pair_id", "turn", "content").agg(
        F.bool_or(F.col("side") == "chosen").alias("chosen"),
        F.bool_or(F.col("side") == "rejected").alias("rejected"),
        F.first("role").alias("role"),
    )
    apart = F.min(F.when(~(F.col("chosen") & F.col("rejected")), F.col("turn")))
    splits = rows.groupBy("pair_id").agg(apart.alias("split"))
    is_prompt = F.col("split").isNull() | (F.col("turn") < F.col("split"))
    sides = F.filter(
        F.array(F.when(F.col("chosen"), "chosen"), F.when(F.col("rejected"), "rejected")), lambda side: side.isNotNull()
    )
    parts = F.when(is_prompt, F.array(F.lit("prompt"))).otherwise(sides)
    placed = rows.join(splits, "pair_id").select(
        "pair_id", F.explode(parts).alias("part"), "turn", F.xxhash64("content").alias("place"), "role", "content"
    )
    trained = (F.col("part") != "prompt") & F.coalesce(F.col("role") == "assistant", F.lit(False))
    return placed.select("pair_id", "part", "turn", "place", "content", trained.alias("trained"))
