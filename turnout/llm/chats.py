"""Chat formatting with deduplication of cumulative conversation snapshots.

Many loggers write a full snapshot of a conversation under a new id after every turn. Training on
all snapshots would overrepresent the opening turns. A rolling hash identifies every prefix of each
conversation, and an anti-join drops conversations that are a prefix of a longer one.

The implementation uses only the DataFrame API. Deduplication shuffles only digests; text is
shuffled for rendering. To avoid skew, common prefixes and heavily duplicated conversations are
aggregated before joining, and very long conversations are distributed across tasks regardless of
their turn numbers.

Input columns are `conv_id`, `turn`, `role` and `text`. Turn numbers are used only for ordering,
with nulls last and ties broken by role, then digest. Duplicate rows count once. A null role
defaults to `unknown` and null text to an empty string. Rows with a null `conv_id` are dropped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    col,
    collect_set,
    concat,
    count,
    expr,
    length,
    lit,
    size,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    transform,
    when,
)

from turnout.operators.joins import lookup_join
from turnout.operators.ordering import BlockedWindow
from turnout.workspace import materialize


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters (ChatML by default) and the roles included in the training loss."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    end_of_turn: str = "<|im_end|>"
    after_turn: str = "\n"
    trained_roles: tuple[str, ...] = ("assistant",)


def format_chats(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 4096,
) -> DataFrame:
    """Deduplicate conversations and render them with a chat template.

    Drops conversations that are a prefix of a longer one and keeps the smallest id among duplicates.

    Returns `conv_id`, `part`, `n_copies` (identical conversations, including this one), `n_turns`,
    `text` and `loss_spans`. Each span holds the zero-based `start` and `end` code point offsets of
    a trained role's content and end-of-turn marker. Text is never truncated or escaped.

    Each conversation produces one row with part 0 unless it exceeds `turns_per_part` turns. Longer
    ones are split every `turns_per_part` turns into rows whose text concatenates in `part` order.
    Extra input columns are ignored, and empty input produces an empty result.
    """
    if turns_per_part < 1:
        raise ValueError("turns_per_part must be at least 1")
    turns_df = _with_sort_key(turns_df)
    digests_df = _assign_turn_positions(
        turns_df.select("conv_id", "place").distinct(), turns_per_part
    )
    prefixes_df = materialize(_rolling_hashes(digests_df))

    deduped_df = (
        prefixes_df.select("conv_id", "part")
        .distinct()
        .join(_deduplicate_conversations(prefixes_df), "conv_id")
    )
    grouped_df = (
        _with_part(turns_df, digests_df)
        .groupBy("conv_id", "part")
        .agg(sort_array(collect_set(struct("place", "text"))).alias("turns"))
    )
    return grouped_df.join(deduped_df, ["conv_id", "part"]).select(
        "conv_id",
        "part",
        "n_copies",
        size("turns").alias("n_turns"),
        _render_turns(template).alias("text"),
        _loss_spans(template).alias("loss_spans"),
    )


def _with_sort_key(turns_df: DataFrame) -> DataFrame:
    """Return `conv_id`, `text` and the turn sort key `place`, which includes a text digest."""
    return (
        turns_df.filter("conv_id IS NOT NULL")
        .selectExpr(
            "conv_id", "turn", "nvl(role, 'unknown') AS role", "nvl(text, '') AS text"
        )
        .selectExpr(
            "conv_id",
            "text",
            "struct(turn IS NULL AS late, turn, role, unhex(sha2(text, 224)) AS digest) AS place",
        )
    )


def _assign_turn_positions(digests_df: DataFrame, turns_per_part: int) -> DataFrame:
    """Add each turn's one-based `position` in its conversation and its `part`, then materialize.

    Range partitioning on the full `place` key distributes turns even if their numbers are equal or
    null. Partition boundaries are sampled, so the partition ids are materialized to stay stable.
    """
    partitioned_df = digests_df.repartitionByRange("conv_id", "place")
    partitioned_df = materialize(
        partitioned_df.withColumn("range", spark_partition_id())
    )
    ranked_df = BlockedWindow(["conv_id"], "place", col("range")).rank(
        partitioned_df, "position"
    )
    part = expr(f"int((position - 1) div {turns_per_part})")
    return materialize(ranked_df.withColumn("part", part).drop("range"))


def _with_part(turns_df: DataFrame, digests_df: DataFrame) -> DataFrame:
    """Add each turn's `part`. The lookup table excludes part 0, so it is usually empty."""
    join_key = to_json("place")
    lookup_df = digests_df.filter("part > 0").select(
        "conv_id", join_key.alias("key"), "part"
    )
    joined_df = lookup_join(
        turns_df.withColumn("key", join_key), lookup_df, ["conv_id", "key"]
    )
    return joined_df.selectExpr(*turns_df.columns, "nvl(part, 0) AS part")


def _rolling_hashes(digests_df: DataFrame) -> DataFrame:
    """Compute the `prefix` hash through each turn and flag the final turn with `is_last`.

    The hash is a running sum of 96-bit terms derived from each turn's position, role and text. The
    sum is computed per part, so even a very long conversation is never sorted in a single task.
    """
    hash_inputs = "position, place.role, place.digest"
    term = f"cast(xxhash64({hash_inputs}) AS decimal(19)) * {2**32}BD + hash({hash_inputs})"
    terms_df = digests_df.selectExpr("conv_id", "part", "position", f"{term} AS term")
    totals_df = BlockedWindow(["conv_id"], "position", col("part")).running_total(
        terms_df, "term"
    )
    return totals_df.selectExpr(
        "conv_id", "part", "running AS prefix", "running = total AS is_last"
    )


def _deduplicate_conversations(prefixes_df: DataFrame) -> DataFrame:
    proper_prefixes_df = prefixes_df.filter("NOT is_last").select("prefix").distinct()
    return (
        prefixes_df.filter("is_last")
        .groupBy("prefix")
        .agg(F.min("conv_id").alias("conv_id"), count("*").alias("n_copies"))
        .join(proper_prefixes_df, "prefix", "left_anti")
        .drop("prefix")
    )


def _render_header(turn: Column, template: ChatTemplate) -> Column:
    return concat(
        lit(template.before_role), turn["place"]["role"], lit(template.after_role)
    )


def _render_turns(template: ChatTemplate) -> Column:
    def render_turn(turn: Column) -> Column:
        suffix = lit(template.end_of_turn + template.after_turn)
        return concat(_render_header(turn, template), turn["text"], suffix)

    return array_join(transform("turns", render_turn), "")


def _loss_spans(template: ChatTemplate) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["length"] + length(_render_header(turn, template))
        end = start + length(turn["text"]) + len(template.end_of_turn)
        new_spans = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        is_trained_role = turn["place"]["role"].isin(*template.trained_roles)
        spans = when(is_trained_role, new_spans).otherwise(acc["spans"])
        return struct(
            (end + len(template.after_turn)).alias("length"), spans.alias("spans")
        )

    initial = "struct(0 AS length, cast(array() AS array<struct<start: int, end: int>>) AS spans)"
    return aggregate("turns", expr(initial), accumulate_spans)["spans"]
