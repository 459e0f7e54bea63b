"""Tests for conversation repair. All chat turns and their defects are synthetic."""

import hashlib
import itertools
import random
import re
from collections import defaultdict
from functools import reduce

import pytest

from metrogauge.llm.edit_search import (
    END,
    OPEN_STATES,
    START,
    chain,
    cheapest_edits,
    crossings,
)
from metrogauge.llm.repair import repair_conversations, summarize_repairs
from tests.builders import make_df
from tests.llm.corpus import documents
from tests.support import rows_of

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
WELL_FORMED_PATTERN = re.compile("(s?(ua)+)?")
TURN_KINDS = [role_code + fault_code for role_code in "sua?" for fault_code in ".~x"]


def enumerate_edit_scripts(turn_kinds):
    """Yield (cost, edit codes) for every script with a well-formed result, allowing two insertions per position."""
    insertions = [
        (2 * len(roles), "I" * len(roles), roles)
        for roles in ("", "u", "a", "ua", "au")
    ]
    choices = [insertions]
    for role_code, fault_code in turn_kinds:
        keep_or_relabel = [(0, "K", role_code), (2, "R", "u"), (2, "R", "a")] * (
            fault_code != "x"
        )
        choices += [
            [
                (3, "D", ""),
                *(
                    (cost + (fault_code == "~"), *rest)
                    for cost, *rest in keep_or_relabel
                ),
            ],
            insertions,
        ]
    for script in itertools.product(*choices):
        costs, edit_codes, roles = zip(*script)
        if WELL_FORMED_PATTERN.fullmatch("".join(roles)):
            yield sum(costs), "".join(edit_codes)


def reference_repair(turns):
    """Return (cost, edit codes, lines) for the minimum-cost script, using dynamic programming on the last role."""
    best = {"": (0, "", ())}

    def relax_transition(table, last_role, prefix, cost, edit_code, role, text):
        if last_role + role[:1] in ("s", "u", "su", "ua", "au") and role:
            script = (
                prefix[0] + cost,
                prefix[1] + edit_code,
                (*prefix[2], f"{role}:{text}"),
            )
            table[role[0]] = min(table.get(role[0], script), script)

    def expand_with_insertions():
        inserted = {}
        for (last_role, script), role in itertools.product(
            best.items(), ("user", "assistant")
        ):
            relax_transition(inserted, last_role, script, 2, "I", role, "")
        return [*best.items(), *inserted.items()]

    for role, text, fault in turns:
        next_best = {}
        for last_role, script in expand_with_insertions():
            deleted = script[0] + 3, script[1] + "D", script[2]
            next_best[last_role] = min(next_best.get(last_role, deleted), deleted)
            for cost, edit_code, new_role in [
                (0, "K", role),
                (2, "R", "user"),
                (2, "R", "assistant"),
            ]:
                if fault not in ("blank", "duplicate"):
                    relax_transition(
                        next_best,
                        last_role,
                        script,
                        cost + (fault == "truncated"),
                        edit_code,
                        new_role,
                        text,
                    )
        best = next_best
    return min(
        script
        for last_role, script in expand_with_insertions()
        if last_role in ("", "a")
    )


def reference_summaries(rows, expected_conv_ids=()):
    conversations = defaultdict(list, {conv_id: [] for conv_id in expected_conv_ids})
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    for conv_id, turns in conversations.items():
        seen, classified_turns = set(), []
        for *_, role, text in sorted(turns):
            stripped = text.strip(" \t\n\x0b\x0c\r")
            checks = {
                "blank": not stripped,
                "duplicate": (role, text) in seen,
                "truncated": stripped[-1:] not in ".!?",
            }
            classified_turns.append(
                (
                    role,
                    text,
                    next((fault for fault, applies in checks.items() if applies), None),
                )
            )
            seen.add((role, text))
        turn_numbers = {turn for is_numbered, turn, *_ in turns if is_numbered}
        cost, edit_codes, lines = reference_repair(classified_turns)
        yield (
            conv_id,
            (
                max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
                if turn_numbers
                else 0
            ),
            *(
                sum(turn[2] == fault for turn in classified_turns)
                for fault in ("blank", "duplicate", "truncated")
            ),
            sum(
                a[0][:1] + b[0][:1] not in ("su", "ua", "au")
                for a, b in itertools.pairwise(classified_turns)
            ),
            cost,
            edit_codes,
            hashlib.sha256("\n".join(lines).encode()).hexdigest(),
        )


def to_edit_script(steps):
    return sum(step.cost for step in steps), "".join(step.edit for step in steps)


def random_turns(rng, conv_id, count):
    roles = ["user", "assistant"] * 3 + ["system", "agent", "tool", None]
    texts = [None, "", " \n", "same.", "same.", "cut off\x0b"]
    for number in range(count):
        text = (
            rng.choice(texts)
            if rng.random() < 0.3
            else f"é {number}{rng.choice('.!?,')}\t"
        )
        yield conv_id, rng.choice(
            [number, number, number, number + 3, None]
        ), rng.choice(roles), text


def test_search_returns_lexicographically_first_min_cost_script():
    exhaustive_cases = [
        kinds
        for length in range(3)
        for kinds in itertools.product(TURN_KINDS, repeat=length)
    ]
    for kinds in exhaustive_cases + [
        random.Random(seed).choices(TURN_KINDS, k=3) for seed in range(60)
    ]:
        assert to_edit_script(cheapest_edits("".join(kinds))) == min(
            enumerate_edit_scripts(kinds)
        ), kinds


def test_segmented_search_matches_full_search():
    for seed in range(300):
        rng = random.Random(seed)
        segments = [
            "".join(rng.choices(TURN_KINDS, k=rng.randint(1, 4)))
            for _ in range(rng.randint(2, 5))
        ]
        start_states = [[START], *[OPEN_STATES] * 4]
        end_states = [*[OPEN_STATES] * (len(segments) - 1), [END]]
        (best_path,) = reduce(chain, map(crossings, segments, start_states, end_states))
        segment_edits = map(
            cheapest_edits, segments, (START, *best_path.via), (*best_path.via, END)
        )
        assert to_edit_script(
            [step for steps in segment_edits for step in steps]
        ) == to_edit_script(cheapest_edits("".join(segments)))


def test_repair_matches_hand_computed_example(spark):
    turns = [(0, "system", "Be kind."), (1, "assistant", "Hello!"), (2, "user", "Hi")]
    turns += [(5, "user", "Yes?"), (5, "user", "Yes?"), (6, "assistant", " ")]
    edits_df = repair_conversations(
        documents(spark, [(7, *turn) for turn in turns], TURNS_SCHEMA)
    )
    actual_df = edits_df.orderBy("step").select(
        "edit", "cost", "role", "text", "turn", "old_role", "fault", "gap", "illegal"
    )
    assert list(map(tuple, actual_df.collect())) == [
        ("K", 0, "system", "Be kind.", 0, "system", None, 0, False),
        ("I", 2, "user", "", None, None, None, None, None),
        ("K", 0, "assistant", "Hello!", 1, "assistant", None, 0, True),
        ("K", 1, "user", "Hi", 2, "user", "truncated", 0, False),
        ("R", 2, "assistant", "Yes?", 5, "user", None, 2, True),
        ("D", 3, "user", "Yes?", 5, "user", "duplicate", 0, True),
        ("D", 3, "assistant", " ", 6, "assistant", "blank", 0, False),
    ]
    expected_digest = hashlib.sha256(
        b"system:Be kind.\nuser:\nassistant:Hello!\nuser:Hi\nassistant:Yes?"
    ).hexdigest()
    assert rows_of(
        summarize_repairs(
            edits_df, make_df(spark, "conv_id bigint", [(7,), (8,), (8,)])
        )
    ) == [
        (7, 2, 1, 1, 1, 3, 11, "KIKKRDD", expected_digest),
        (8, 0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest()),
    ]


@pytest.mark.parametrize("segment_turns", [1000, 5])
def test_repair_matches_reference_with_malformed_turns_and_skew(
    spark, tiny_tasks, segment_turns
):
    rng = random.Random(segment_turns)
    rows = [
        turn
        for conv_id in (None, *range(1, 50))
        for turn in random_turns(rng, conv_id, rng.randint(1, 9))
    ]
    rows += [
        *random_turns(rng, 0, 120),
        *[(0, 60, "user", "again.")] * 20,
        (1, 2, "user", "long " * 400_000),
    ]
    edits_df = repair_conversations(
        documents(spark, rows, TURNS_SCHEMA), segment_turns=segment_turns, fan_in=6
    )
    assert set(rows_of(summarize_repairs(edits_df))) == set(reference_summaries(rows))


def test_empty_input_returns_no_rows(spark):
    assert (
        summarize_repairs(
            repair_conversations(documents(spark, [], TURNS_SCHEMA))
        ).collect()
        == []
    )
