"""Repair the structure of chat conversations with minimum-cost edits.

A valid conversation is either empty, or an optional system turn followed by user/assistant pairs.
Turns are range-partitioned, sorted and split into segments of bounded length; almost all
conversations fit in one segment. Each segment is encoded as a signature of its roles and defects.
Distinct signatures are sorted by their reversed string to colocate those that share a suffix, so
`turn_grammar` solves each suffix once per task. Multi-segment conversations are stitched together
from small per-segment summaries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    expr,
    get,
    isnull,
    lag,
    lead,
    left,
    length,
    lit,
    monotonically_increasing_id,
    regexp_count,
    reverse,
    right,
    rtrim,
    sha2,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    unhex,
    upper,
    when,
)

from starweave.llm import turn_grammar
from starweave.llm.frames import Workspace, workspace
from starweave.llm.tasks import map_groups, map_rows
from starweave.llm.turn_grammar import CLOSES, INSERT, MUST_GO, OPENS, EditCosts, Route
from starweave.operators.joins import shuffle_join, salted_join
from starweave.sources.storage import materialize

_WHITESPACE = " \t\n\v\f\r"
_SENTENCE_ENDS = ".!?"

# Matches a role initial that is followed by anything other than the expected next role.
_ILLEGAL_PAIR = "[sa](?=[^u])|u(?=[^a])|o(?=.)"

_ROUTE_SCHEMA = "entry int, exit int, cost long, n_turns long, audit string"
_COUNT_COLUMNS = ("blank", "duplicate", "truncated", "illegal")


class RepairResult(NamedTuple):
    """A per-conversation defect report and the repaired turns.

    `report` has one row per `conv_id`, with counts of `gaps` in the turn numbers, of `blank`,
    `duplicate` and `truncated` turns and of `illegal` role transitions, plus the `cost` and `audit`
    of the edits. `turns` has `conv_id`, `turn` (0-based), `role`, `text`, `edit` and `source_turn`.
    """

    report: DataFrame
    turns: DataFrame


@dataclass(frozen=True)
class ConversationRepair:
    """Repairs conversations using the given edit `costs`.

    `segment_turns` caps the number of turns per segment and does not affect the result.

    A turn is classified by the first defect that applies: blank (only whitespace), duplicate (same
    role and text as an earlier turn in the conversation) or truncated (does not end in `.`, `!` or
    `?`). Blank and duplicate turns are deleted. Roles are identified by their first letter, and
    inserted turns have empty text.
    """

    costs: EditCosts = EditCosts()
    segment_turns: int = 1024

    def __post_init__(self) -> None:
        if min(self.costs[:3]) <= 0 or self.costs.truncated < 0:
            raise ValueError("every edit must have a positive cost")

    def repair(self, turns: DataFrame) -> RepairResult:
        """Repair rows of (`conv_id`, `turn`, `role`, `text`), ignoring any other columns.

        Rows are ordered by `turn` (nulls first), then by role and text. Rows with a null `conv_id`
        are dropped, null roles and texts are treated as empty, and repeated rows are duplicates.
        Long texts and conversations are processed in full. Empty input produces empty results.
        """
        with workspace(turns.sparkSession) as ws:
            ordered = ws.store(_order_turns(turns))
            plans = self._plan(ws, ws.store(self._segments(ordered)))
            return RepairResult(
                materialize(_build_report(plans)),
                materialize(_apply_repairs(plans, ordered)),
            )

    def _segments(self, turns: DataFrame) -> DataFrame:
        """Compute each segment's `first_row`, `signature` and partial counts for the report."""
        first_occurrences = turns.groupBy("conv_id", "digest").agg(
            F.min("row").alias("row")
        )
        flagged = shuffle_join(
            turns,
            first_occurrences.select("row", lit(True).alias("is_first")),
            "row",
            "left",
        )
        is_blank = col("is_blank")
        is_duplicate = isnull("is_first")
        initial = col("initial")
        symbol = when(is_blank | is_duplicate, MUST_GO).when(
            col("is_cut"), upper(initial)
        )
        member = struct(
            "row", "turn", "initial", symbol.otherwise(initial).alias("symbol")
        )
        segments = flagged.groupBy(
            "conv_id", expr(f"row DIV {self.segment_turns}")
        ).agg(
            sort_array(collect_list(member)).alias("members"),
            count_if(is_blank).alias("blank"),
        )
        segments = segments.selectExpr(
            "conv_id",
            "blank",
            "members[0].row AS first_row",
            "array_join(members.symbol, '') AS symbols",
            "array_join(members.initial, '') AS initials",
            "array_min(members.turn) AS min_turn",
            "array_max(members.turn) AS max_turn",
            "size(array_distinct(array_compact(members.turn))) AS n_numbers",
        )

        def previous(name: str) -> Column:
            return lag(name).over(window)

        window = Window.partitionBy("conv_id").orderBy("first_row")
        start_marker = when(isnull(previous("first_row")), OPENS)
        end_marker = when(isnull(lead("first_row").over(window)), CLOSES)
        initials = concat_ws("", right(previous("initials"), lit(1)), "initials")
        boundary_overlap = when(previous("max_turn") == col("min_turn"), 1).otherwise(0)
        return segments.select(
            *("conv_id", "first_row", "min_turn", "max_turn", "blank"),
            concat_ws("", start_marker, "symbols", end_marker).alias("signature"),
            (col("n_numbers") - boundary_overlap).alias("n_numbers"),
            (regexp_count("symbols", lit(MUST_GO)) - col("blank")).alias("duplicate"),
            regexp_count("symbols", lit("[A-Z]")).alias("truncated"),
            regexp_count(initials, lit(_ILLEGAL_PAIR)).alias("illegal"),
        )

    def _plan(self, ws: Workspace, segments: DataFrame) -> DataFrame:
        """Add each segment's chosen `route` and its `first_turn` number after the repair."""

        def solve(signatures: Iterator[tuple]) -> Iterator[tuple]:
            automaton = turn_grammar.SuffixAutomaton(self.costs)
            return (
                (signature, automaton.routes(signature)) for (signature,) in signatures
            )

        distinct = segments.select("signature").distinct().orderBy(reverse("signature"))
        solved = map_rows(
            distinct, solve, f"signature string, routes array<struct<{_ROUTE_SCHEMA}>>"
        )
        routed = ws.store(
            salted_join(segments, solved, ["signature"], "inner", "first_row")
        )

        is_complete = col("signature").startswith(OPENS) & col("signature").endswith(
            CLOSES
        )
        complete = routed.filter(is_complete).withColumns(
            {"choice": lit(0), "first_turn": lit(0)}
        )
        route_summaries = transform("routes", lambda route: route.dropFields("audit"))
        partial = routed.filter(~is_complete)
        choices = map_groups(
            partial.select("conv_id", "first_row", route_summaries.alias("routes")),
            _stitch_segments,
            "first_row long, choice int, first_turn long",
        )
        chosen = complete.unionByName(
            shuffle_join(partial, ws.store(choices), "first_row")
        )
        return chosen.withColumn("route", get("routes", col("choice"))).drop("routes")


def transcript_digests(turns: DataFrame) -> DataFrame:
    """Compute the `sha256` of the newline-joined `role:text` lines of each `conv_id` with turns.

    Partial digests cannot be merged, so one task streams each conversation in constant memory.
    """

    def hash_conversations(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, lines in groupby(rows, itemgetter(0)):
            digest = sha256()
            for i, (_, line) in enumerate(lines):
                digest.update(b"\n" + line if i else line)
            yield conv_id, digest.hexdigest()

    lines = turns.select(
        "conv_id", "turn", concat_ws(":", "role", "text").alias("line")
    )
    lines = lines.repartition("conv_id").sortWithinPartitions("conv_id", "turn")
    lines = lines.select("conv_id", col("line").cast("binary"))
    return map_rows(lines, hash_conversations, "conv_id long, sha256 string")


def _order_turns(turns: DataFrame) -> DataFrame:
    """Sort the turns and add an increasing `row` id, the role initial, defect flags and a digest.

    Row ids are consecutive within a partition, with large gaps between partitions.
    """
    role, text = (
        coalesce(col(name).cast("string"), lit("")) for name in ("role", "text")
    )
    rows = turns.filter("conv_id IS NOT NULL").select(
        col("conv_id").cast("long"),
        col("turn").cast("long"),
        role.name("role"),
        text.name("text"),
    )
    # The last sort key is a salt that spreads heavily duplicated rows across range partitions.
    rows = rows.withColumn("copy", spark_partition_id()).orderBy(*rows.columns, "copy")
    trimmed = rtrim("text", lit(_WHITESPACE))
    initial = left("role", lit(1))
    return rows.drop("copy").withColumns(
        {
            "row": monotonically_increasing_id(),
            "initial": when(initial.isin(*"sua"), initial).otherwise("o"),
            "is_blank": trimmed == "",
            "is_cut": ~right(trimmed, lit(1)).isin(*_SENTENCE_ENDS),
            "digest": unhex(sha2(concat_ws(":", length("role"), "role", "text"), 256)),
        }
    )


def _stitch_segments(conversations: Iterator[list[tuple]]) -> Iterator[tuple]:
    for rows in conversations:
        rows.sort(key=itemgetter(1))
        segments = [[Route(**route) for route in routes] for *_, routes in rows]
        n_turns = 0
        for row, routes, choice in zip(
            rows, segments, turn_grammar.choose_routes(segments)
        ):
            yield row[1], choice, n_turns
            n_turns += routes[choice].n_turns


def _build_report(plans: DataFrame) -> DataFrame:
    expected_turns = F.max("max_turn").cast("decimal(20, 0)") - F.min("min_turn") + 1
    audits = sort_array(collect_list(struct("first_row", "route.audit")))
    return plans.groupBy("conv_id").agg(
        coalesce(expected_turns - F.sum("n_numbers"), lit(0))
        .try_cast("long")
        .alias("gaps"),
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
        F.sum("route.cost").alias("cost"),
        array_join(audits["audit"], "").alias("audit"),
    )


def _apply_repairs(plans: DataFrame, turns: DataFrame) -> DataFrame:
    def expand_edits(segments: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, first_row, first_turn, *plan in segments:
            for turn, (offset, edit, role) in enumerate(
                turn_grammar.apply_audit(*plan), first_turn
            ):
                yield conv_id, turn, first_row + offset, edit, role

    edits = map_rows(
        plans.select(
            "conv_id",
            "first_row",
            "first_turn",
            "signature",
            "route.entry",
            "route.audit",
        ),
        expand_edits,
        "conv_id long, turn long, row long, edit string, new_role string",
    )
    source_turns = turns.select("row", "role", "text", col("turn").alias("source_turn"))
    has_source = col("edit") != INSERT
    return shuffle_join(edits, source_turns, "row", "left").select(
        "conv_id",
        "turn",
        coalesce("new_role", "role").alias("role"),
        when(has_source, col("text")).otherwise("").alias("text"),
        "edit",
        when(has_source, col("source_turn")).alias("source_turn"),
    )
