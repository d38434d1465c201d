"""Renders dialogues once from each participant's point of view, for training chat models.

In a participant's rendering, its own turns are the assistant's, and the other participants are
users with their names. Everything runs as built-in SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quillcast.llm.storage import stored

#: Turns that go into one rendering; longer dialogues give several.
SEGMENT_TURNS = 64
#: Turns of the segment before that open a rendering as context, untrained.
CONTEXT_TURNS = 16
#: The speaker that sets the scene: it is nobody's point of view and never trained on.
SYSTEM = "system"


def _header(speaker: Column, own: Column) -> Column:
    name = F.regexp_replace(speaker, r"[^\p{L}\p{N}_-]+", "_")
    role = F.when(speaker == own, "assistant").when(speaker == SYSTEM, SYSTEM).otherwise(F.concat(F.lit("user name="), name))
    return F.concat(F.lit("<|im_start|>"), role, F.lit("\n"))


def _body(text: Column) -> Column:
    # A marker inside a text must not open or close a turn.
    return F.concat(F.replace(text, F.lit("<|im_"), F.lit("< |im_")), F.lit("<|im_end|>\n"))


def _numbered(turns: DataFrame) -> DataFrame:
    """Adds ``n``, a turn's place in its conversation from 0, however long the conversation is.

    Turns are ranked within blocks of the whole order; only counts by block and conversation are added up.
    """
    order = ["conv_id", "turn", "speaker", "text", "_row"]  # the last parts even equal turns
    ranged = turns.withColumn("_row", F.monotonically_increasing_id()).repartitionByRange(*order)
    # Join keys without nulls, so that Spark matches them by plain equality.
    keys = [F.spark_partition_id().alias("_block"), F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("_conv"), F.col("conv_id").isNull().alias("_none")]
    blocks = stored(ranged.select("*", *keys), "dialogue-blocks")
    ahead = Window.partitionBy("_conv", "_none").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    counts = blocks.groupBy("_conv", "_none", "_block").agg(F.count("*").alias("_n"))
    counts = counts.select("_conv", "_none", "_block", F.coalesce(F.sum("_n").over(ahead), F.lit(0)).alias("_ahead"))
    within = Window.partitionBy("_conv", "_none", "_block").orderBy(*order[1:])
    ranked = blocks.withColumn("_rank", F.row_number().over(within) - 1).join(counts, ["_conv", "_none", "_block"])
    return ranked.select("conv_id", "turn", "speaker", "text", (F.col("_ahead") + F.col("_rank")).alias("n"))


def rotate_perspectives(turns: DataFrame, segment_turns: int = SEGMENT_TURNS) -> DataFrame:
    """One rendering for each conversation, segment and participant of the conversation.

    Takes ``conv_id``, ``turn``, ``role`` (the speaker) and ``text``. Returns ``conv_id``,
    ``segment`` (a turn's place divided by ``segment_turns``, so that no rendering grows without bound),
    ``speaker``, ``text`` and ``trained``, the spans (start, end) of the speaker's own words and
    their end marks, in code points, to which a training loss applies. Every participant gets every
    segment, also those in which it is silent. A segment after the first opens with up to
    ``CONTEXT_TURNS`` turns of the one before, which are not trained again.

    Turns go by number; equal numbers go by speaker and text, and repeated rows stay repeated. A
    null number comes first, a null speaker is called ``unknown``, a null text is
    empty, and null conversation ids form one conversation. A conversation in which only the system
    speaks has no rendering. Other columns are ignored.
    """
    speaker = F.coalesce(F.col("role"), F.lit("unknown"))
    numbered = _numbered(turns.select("conv_id", "turn", speaker.alias("speaker"), F.coalesce("text", F.lit("")).alias("text")))
    numbered = stored(numbered, "dialogue-turns")
    segment = F.floor(F.col("n") / segment_turns)
    also_next = F.col("n") % segment_turns >= segment_turns - CONTEXT_TURNS
    places = F.when(also_next, F.array(segment, segment + 1)).otherwise(F.array(segment))
    said = numbered.select("conv_id", F.explode(places).alias("segment"), F.struct("n", "speaker", "text").alias("said"))
    segments = said.groupBy("conv_id", "segment").agg(F.sort_array(F.collect_list("said")).alias("said"))
    first = F.col("segment") * segment_turns
    segments = segments.where(F.element_at("said", -1)["n"] >= first)  # not of context alone
    speakers = numbered.where(F.col("speaker") != SYSTEM).select(F.col("conv_id").alias("_conv"), "speaker").distinct()
    views = segments.join(speakers, F.col("conv_id").eqNullSafe(F.col("_conv")))

    own = F.col("speaker")
    text = F.array_join(F.transform("said", lambda t: F.concat(_header(t["speaker"], own), _body(t["text"]))), "")
    none = F.array().cast("array<struct<start:int,end:int>>")

    def add(done: Column, t: Column) -> Column:
        start = done["at"] + F.length(_header(t["speaker"], own))
        end = start + F.length(_body(t["text"]))
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when((t["speaker"] == own) & (t["n"] >= first), F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    trained = F.aggregate("said", F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda done: done["spans"])
    return views.select("conv_id", "segment", "speaker", text.alias("text"), trained.alias("trained"))
