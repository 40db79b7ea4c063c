"""Tests for conversation repair. All chat turns are synthetic."""

import random
import re
from hashlib import sha256
from itertools import groupby, pairwise, product

import pytest

from starweave.llm.conversation_repair import ConversationRepair, transcript_digests
from starweave.llm.tables import SCHEMAS
from starweave.llm.turn_grammar import EditCosts, SuffixAutomaton, choose_routes
from starweave.sources.tables import create_literal_table
from tests.llm.corpus import collect_by_id, prose, with_clashing_columns

ROLES = {"u": "user", "a": "assistant"}
INSERTS = [(2 * len(run), "I" * len(run), run) for run in ("", "u", "a", "ua", "au")]


def edits_of(symbol):
    """Return all possible edits of one turn as (cost, audit, role initials) tuples."""
    truncated = symbol.isupper()
    retaining_edits = [
        (truncated, "K", symbol.lower()),
        (2 + truncated, "R", "u"),
        (2 + truncated, "R", "a"),
    ]
    return [(3, "D", ""), *(retaining_edits if symbol != "x" else [])]


def find_min_cost_edits(symbols):
    """Search all edits from left to right, keeping the minimum-cost script per role sequence."""
    scripts = [(0, "", "")]
    for edits in [*map(edits_of, symbols), [(0, "", "")]]:
        extended = [
            [a + b + c for a, b, c in zip(*parts)]
            for parts in product(scripts, INSERTS, edits)
        ]
        viable = (script for script in extended if re.fullmatch("s?(ua)*u?", script[2]))
        scripts = {
            script[2]: tuple(script) for script in sorted(viable, reverse=True)
        }.values()
    return min(script for script in scripts if re.fullmatch("(s?(ua)+)?", script[2]))


def brute_force_repair(rows):
    """Map each conversation ID to its report row and repaired (role, text, edit, source turn) list."""
    rows = [
        (c, turn, role or "", text or "")
        for c, turn, role, text in rows
        if c is not None
    ]
    rows.sort(key=lambda row: (row[0], row[1] is not None, *row[1:]))
    results = {}
    for conv_id, conv_rows in groupby(rows, lambda row: row[0]):
        conv_rows, defect_codes, symbols = [row[1:] for row in conv_rows], [], ""
        for i, (_, role, text) in enumerate(conv_rows):
            body = text.strip(" \t\n\v\f\r")
            initial = role[0] if role[:1] in tuple("sua") else "o"
            is_duplicate = (role, text) in [previous[1:] for previous in conv_rows[:i]]
            defect_codes.append(
                [not body, is_duplicate, body[-1:] not in ".!?", True].index(True)
            )
            symbols += ["x", "x", initial.upper(), initial][defect_codes[-1]]
        turn_numbers = {turn for turn, *_ in conv_rows} - {None}
        n_gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        n_invalid_transitions = sum(
            a[1][:1] + b[1][:1] not in ("su", "ua", "au")
            for a, b in pairwise(conv_rows)
        )
        cost, audit, initials = find_min_cost_edits(symbols)
        source_turns = iter(conv_rows)
        initials = iter(initials)
        turns = []
        for edit in audit:
            turn, role, text = (None, None, "") if edit == "I" else next(source_turns)
            if edit != "D":
                initial = next(initials)
                turns.append(
                    (role if edit == "K" else ROLES[initial], text, edit, turn)
                )
        results[conv_id] = (
            conv_id,
            n_gaps,
            *map(defect_codes.count, range(3)),
            n_invalid_transitions,
            cost,
            audit,
        ), turns
    return results


def transcript_digest(turns):
    return sha256(
        "\n".join(f"{role}:{text}" for role, text, *_ in turns).encode()
    ).hexdigest()


def make_edge_case_turns():
    rng = random.Random(5)
    roles = [*["user", "assistant"] * 4, "system", "tool", "User", "usr", "", None]
    texts = [
        None,
        "",
        " \t\n",
        "Again.",
        "Again. ",
        "cut off",
        "Oh?\r\n",
        "日本語。",
        "a. ",
    ]

    def make_turn(conv_id, turn_no):
        text = rng.choice(texts) if rng.random() < 0.4 else f"{prose(rng.random(), 3)}."
        return (
            conv_id,
            rng.choice([turn_no] * 9 + [turn_no + 3, None]),
            rng.choice(roles),
            text,
        )

    sizes = {-1: 120, **{conv_id: rng.randint(1, 7) for conv_id in range(60)}}
    rows = [
        make_turn(conv_id, turn_no)
        for conv_id, size in sizes.items()
        for turn_no in range(size)
    ]
    rows += [
        (2**40, None, "system", prose("long", 30_000)),
        *[(70, 1, "user", "Hello?")] * 30,
    ]
    rng.shuffle(rows)
    return rows


def test_automaton_finds_min_cost_edits_and_shares_suffixes_for_short_signatures():
    signatures = [
        "".join(chars) for n in range(5) for chars in product("suaoxSA", repeat=n)
    ]
    automaton = SuffixAutomaton(EditCosts())
    for symbols in sorted(signatures, key=lambda symbols: symbols[::-1]):
        (route,) = automaton.routes(f"^{symbols}$")
        assert (route.cost, route.audit) == find_min_cost_edits(symbols)[:2]
    assert automaton.n_nodes == len(signatures)


def test_audit_is_independent_of_segment_boundaries():
    rng = random.Random(0)
    for _ in range(500):
        automaton = SuffixAutomaton(EditCosts(*rng.choices(range(1, 5), k=4)))
        parts = [
            "".join(rng.choices("suaoxxSUA", k=rng.randint(1, 3))) for _ in range(4)
        ]
        parts[0], parts[-1] = "^" + parts[0], parts[-1] + "$"
        segments = list(map(automaton.routes, parts))
        chosen = [routes[i] for routes, i in zip(segments, choose_routes(segments))]
        assert (
            "".join(route.audit for route in chosen)
            == automaton.routes("".join(parts))[0].audit
        )


def test_report_and_repaired_turns_match_brute_force(spark, configure):
    configure({"spark.starweave.rowsPerSalt": 2})
    rows = [*make_edge_case_turns(), (None, 0, "user", "Nobody's.")]
    turns_df = with_clashing_columns(
        create_literal_table(spark, rows, SCHEMAS["conversations"])
    )
    (report_df, repaired_df), expected = ConversationRepair(segment_turns=7).repair(
        turns_df
    ), brute_force_repair(rows)
    assert collect_by_id(report_df) == {
        conv_id: row for conv_id, (row, _) in expected.items()
    }
    assert sorted(repaired_df.collect()) == [
        (conv_id, i, *turn)
        for conv_id, (_, turns) in expected.items()
        for i, turn in enumerate(turns)
    ]
    digests = {
        conv_id: transcript_digest(turns)
        for conv_id, (_, turns) in expected.items()
        if turns
    }
    assert dict(transcript_digests(repaired_df).collect()) == digests


def test_rejects_zero_cost_edits():
    with pytest.raises(ValueError, match="positive cost"):
        ConversationRepair(EditCosts(insert=0))
