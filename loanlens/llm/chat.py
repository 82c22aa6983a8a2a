"""Deduplicate logged conversation snapshots and format the result as training text.

A service that logs the whole history with every request stores a conversation once for each of its
turns. A 128-bit rolling hash identifies every prefix of every conversation. A conversation whose
full hash matches a proper prefix of another is a snapshot, and an anti-join drops it.

Deduplication shuffles only hashes. The texts are then shuffled once, to group them by conversation.
A conversation of any length is hashed in parallel slices, and aggregated in parts of bounded size.

The input has one row per turn: conv_id, turn, role and text. Rows are deduplicated on all four
columns. Turns are ordered by ``turn``, nulls first, with ties broken by content hash; gaps do not
matter. A null role becomes "unknown" and a null text becomes empty. Rows with a null conv_id are
dropped. Other columns are ignored.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.llm.frames import stage
from loanlens.plans.joins import lookup, prune
from loanlens.plans.ordered import running_totals

TURNS_PER_PART = 1000
_TURN_KEY = ["conv_id", "turn", "content"]


@dataclass(frozen=True)
class ChatTemplate:
    """The format of a rendered turn: start marker, role, newline, text, end marker, newline."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    trained_role: str = "assistant"

    def disarmed(self, text: Column) -> Column:
        """Escape any markers in ``text`` by inserting a space, to prevent turn injection."""
        for marker in (self.start, self.end):
            text = F.replace(text, F.lit(marker), F.lit(f"{marker[0]} {marker[1:]}"))
        return text

    def written(self, turn: Column) -> Column:
        """Render a turn as ``text``, with its body length as ``trained`` for the trained role."""
        header = F.concat(F.lit(self.start), self.disarmed(turn["role"]), F.lit("\n"))
        body = F.concat(self.disarmed(turn["text"]), F.lit(self.end))
        return F.struct(
            F.concat(header, body, F.lit("\n")).alias("text"),
            F.when(turn["role"] == self.trained_role, F.length(body)).alias("trained"),
        )


def deduplicate_snapshots(turns: DataFrame) -> DataFrame:
    """Return the turns of maximal conversations: conv_id, position (from 1), role, text, n_copies.

    Among identical conversations the smallest id is kept, and ``n_copies`` is their total count.
    """
    parts = _maximal_parts(turns, TURNS_PER_PART)
    position = F.col("part") * TURNS_PER_PART + F.col("index") + 1
    return parts.select("*", F.posexplode("turns").alias("index", "said")).select(
        "conv_id", position.alias("position"), "said.role", "said.text", "n_copies"
    )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render the maximal conversations: conv_id, part, n_turns, n_copies, text, trained_spans.

    A conversation is one row, part 0, unless it is longer than ``turns_per_part``; it is then split
    into consecutive parts. For the loss mask, ``trained_spans`` lists the (start, end) code point
    offsets within ``text`` of each turn body of the trained role, including its end marker.
    """
    parts = _maximal_parts(turns, turns_per_part)
    return parts.withColumn("written", F.transform("turns", template.written)).select(
        "conv_id",
        "part",
        F.size("written").cast("long").alias("n_turns"),
        "n_copies",
        F.array_join("written.text", "").alias("text"),
        _trained_spans(F.col("written")).alias("trained_spans"),
    )


def _maximal_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Return one row per part of each maximal conversation: conv_id, part, turns, n_copies."""
    if turns_per_part < 1:
        raise ValueError("a part needs at least one turn")
    role = F.coalesce("role", F.lit("unknown"))
    text = F.coalesce("text", F.lit(""))
    digest = F.sha2(F.concat_ws(":", F.length(role), role, text), 256)
    normalized = turns.filter(F.isnotnull("conv_id")).select(
        "conv_id",
        F.coalesce(F.col("turn").cast("long"), F.lit(-(1 << 63))).alias("turn"),
        F.substring(F.unhex(digest), 1, 16).alias("content"),
        role.alias("role"),
        text.alias("text"),
    )
    prefixes = stage(_with_prefix_hashes(normalized.select(_TURN_KEY).distinct()))
    prefixes = prefixes.withColumn(
        "part", F.floor((F.col("position") - 1) / turns_per_part)
    )
    maximal_parts = stage(
        prefixes.groupBy("conv_id")
        .agg(
            F.max_by("through", "position").alias("name"),
            F.max("part").alias("last_part"),
        )
        .groupBy("name", "last_part")
        .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies"))
        .join(
            prefixes.select(F.col("before").alias("name")).distinct(),
            "name",
            "left_anti",
        )
        .select(
            "conv_id",
            F.explode(F.sequence(F.lit(0), "last_part")).alias("part"),
            "n_copies",
        )
    )
    sorted_turns = F.sort_array(
        F.collect_set(F.struct("turn", "content", "role", "text"))
    )
    # The join keys match the grouping keys, which avoids shuffling the texts again.
    return (
        _with_parts(prune(normalized, maximal_parts, "conv_id"), prefixes)
        .groupBy("conv_id", "part")
        .agg(sorted_turns.alias("turns"))
        .join(maximal_parts, ["conv_id", "part"])
    )


def _with_prefix_hashes(turns: DataFrame) -> DataFrame:
    """Add each turn's position and exclusive (``before``) and inclusive (``through``) prefix hash.

    A prefix hash is two running sums of hashes of (position, content), each updated by one addition.
    """
    order_cols = ["turn", "content"]
    numbered = running_totals(turns, ["conv_id"], order_cols, position=F.lit(1))
    hash_terms = {
        lane: F.xxhash64(F.lit(lane), "position", "content").cast("decimal(20,0)")
        for lane in ("high", "low")
    }
    return running_totals(numbered, ["conv_id"], order_cols, **hash_terms).select(
        *_TURN_KEY,
        "position",
        F.struct(*(F.col(lane).cast("decimal(38,0)") for lane in hash_terms)).alias(
            "through"
        ),
        F.struct(
            *(
                (F.col(lane) - term).cast("decimal(38,0)")
                for lane, term in hash_terms.items()
            )
        ).alias("before"),
    )


def _with_parts(turns: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Add each turn's part number. Only multipart conversations are joined on the turn key."""
    multipart_ids = stage(
        prefixes.filter(F.col("part") == 1).select("conv_id").distinct()
    )
    parts = lookup(
        prefixes.select(*_TURN_KEY, "part"), multipart_ids, "conv_id", "left_semi"
    )
    single_part = lookup(turns, multipart_ids, "conv_id", "left_anti").withColumn(
        "part", F.lit(0)
    )
    return (
        lookup(turns, multipart_ids, "conv_id", "left_semi")
        .dropDuplicates(_TURN_KEY)
        .join(parts, _TURN_KEY)
        .unionByName(single_part)
    )


def _trained_spans(rendered_turns: Column) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        length = acc["length"] + F.length(turn["text"])
        spans = acc["spans"]
        span = F.struct(
            (length - 1 - turn["trained"]).alias("start"), (length - 1).alias("end")
        )
        spans = F.when(F.isnull(turn["trained"]), spans).otherwise(
            F.array_append(spans, span)
        )
        return F.struct(length.alias("length"), spans.alias("spans"))

    empty_spans = F.array().cast("array<struct<start: long, end: long>>")
    initial = F.struct(
        F.lit(0).cast("long").alias("length"), empty_spans.alias("spans")
    )
    return F.aggregate(rendered_turns, initial, accumulate_spans)["spans"]
