"""Test conversation repair against a brute-force enumeration of edits. All conversations are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from itertools import product

import pytest

from ledgerloom.llm import conversation_repair, edit_search
from ledgerloom.llm.conversation_repair import (
    repair_conversations,
    build_repair_report,
    explode_repaired_turns,
)
from ledgerloom.llm.conversations import group_turns
from ledgerloom.llm.edit_search import (
    END,
    START,
    EditCosts,
    cheapest_plan,
    crossings,
    compose_transitions,
    suffix_lower_bounds,
)
from tests.comparing import column
from tests.llm.chats import (
    find_best_repair,
    group_sorted_turns,
    reference_repair_report,
    make_random_turns,
    sha256,
)
from tests.llm.corpus import LONG_TEXT, frame, to_multiset, with_extra_columns

ROLES = {"s": "system", "u": "user", "a": "assistant", "x": "tool"}
TEXT_TEMPLATES_BY_FAULT = {"-": "Turn {}.", "t": "Turn {}", "b": ""}
ALTERNATIVE_COSTS = [
    EditCosts(rerole=1, delete=2, insert=5, truncation=4),
    EditCosts(rerole=7, delete=3, insert=1, truncation=1),
]


def make_turns(initials: str, faults: str) -> list[tuple[str, str]]:
    return [
        (ROLES[initial], TEXT_TEMPLATES_BY_FAULT[fault].format(index))
        for index, (initial, fault) in enumerate(zip(initials, faults))
    ]


def sample_roles_and_faults(rng: random.Random, num_turns: int) -> tuple[str, str]:
    return "".join(rng.choices("uuuaaasx", k=num_turns)), "".join(
        rng.choices("---tb", k=num_turns)
    )


@pytest.mark.parametrize("costs", [EditCosts(), *ALTERNATIVE_COSTS])
def test_search_finds_optimal_plan_for_all_short_conversations(costs):
    for turns in (
        turns
        for length in range(4)
        for turns in product(product(ROLES, TEXT_TEMPLATES_BY_FAULT), repeat=length)
    ):
        initials, faults = (
            "".join(turn[field_index] for turn in turns) for field_index in (0, 1)
        )
        expected = find_best_repair(
            make_turns(initials, faults), costs, exhaustive=len(turns) < 3
        )
        assert cheapest_plan(initials, faults, START, END, costs)[:2] == expected[:2], (
            initials,
            faults,
        )


@pytest.mark.parametrize("costs", [EditCosts(), *ALTERNATIVE_COSTS])
def test_lower_bounds_are_admissible_and_longer_searches_are_optimal(costs):
    rng = random.Random(1)
    for initials, faults in (
        sample_roles_and_faults(rng, rng.randint(4, 40)) for _ in range(150)
    ):
        assert (
            cheapest_plan(initials, faults, START, END, costs)[:2]
            == find_best_repair(make_turns(initials, faults), costs)[:2]
        )
        true_costs = (
            cheapest_plan(initials, faults, start_state, end_state, costs).cost
            for start_state, end_state in product("ua", "ua")
        )
        assert suffix_lower_bounds(initials, faults, costs)[0] <= min(true_costs)


@pytest.mark.parametrize(
    ("initials", "faults"),
    [
        ("u" * 256, "t" * 256),
        ("uua" * 85, "tt-" * 85),
        ("s" * 256, "-" * 256),
        sample_roles_and_faults(random.Random(2), 256),
    ],
    ids=["all truncated", "ties throughout", "all system", "random"],
)
def test_pruning_limits_node_expansions_with_many_ties(monkeypatch, initials, faults):
    expansion_counts = Counter()
    original_moves = edit_search._moves
    monkeypatch.setattr(
        edit_search,
        "_moves",
        lambda *args: expansion_counts.update(["nodes"]) or original_moves(*args),
    )
    plan = cheapest_plan.__wrapped__(initials, faults, START, END, EditCosts())
    assert (
        plan[:2] == find_best_repair(make_turns(initials, faults))[:2]
        and expansion_counts["nodes"] < 2 * len(initials) ** 2
    )


@pytest.mark.parametrize("costs", [EditCosts(), *ALTERNATIVE_COSTS])
def test_composed_transitions_match_single_search(costs):
    def sort_by_start_state(transitions):
        return sorted(transitions, key=lambda transition: transition[0])

    rng = random.Random(4)
    for is_first, is_last, _ in product((False, True), (False, True), range(25)):
        initials, faults = sample_roles_and_faults(rng, 12)
        part_transitions = [
            crossings(
                initials[start : start + 3],
                faults[start : start + 3],
                is_first and start == 0,
                is_last and start == 9,
                costs,
            )
            for start in range(0, 12, 3)
        ]
        expected = crossings(initials, faults, is_first, is_last, costs)
        assert sort_by_start_state(
            compose_transitions(part_transitions)
        ) == sort_by_start_state(expected)


def test_repair_matches_hand_computed_example(spark):
    rows = [
        (1, 0, "assistant", "Hello!"),
        (1, 1, "user", "Who are you?"),
        (1, 1, "user", "Who are you?"),
        (1, 4, "user", "A helper."),
        (1, 5, "user", " \n"),
        (1, 6, "user", "Good."),
    ]
    (repaired,) = repair_conversations(frame(spark, rows, "conversations")).collect()
    # IKKDRDKI and RRDKDR also cost 17, but ties are broken by ASCII order.
    assert repaired[4:] == (2, 1, 1, 0, 4, 17, "IKKDIKDR")
    assert list(map(tuple, repaired.turns)) == [
        (None, "user", ""),
        (0, "assistant", "Hello!"),
        (1, "user", "Who are you?"),
        (None, "assistant", ""),
        (4, "user", "A helper."),
        (6, "assistant", "Good."),
    ]


@pytest.mark.parametrize("turns_per_part", [1, 5, 256])
def test_edge_case_repairs_are_independent_of_part_size(
    spark, without_broadcasts, turns_per_part
):
    rows = [
        row
        for conv_id in (None, *range(40))
        for row in make_random_turns(conv_id, 1 + (conv_id or 30), seed=conv_id or 0)
    ]
    rows += (
        [(50, None, None, None)] * 7
        + [(51, 0, "system", "Alone.")]
        + [(52, 0, "user", LONG_TEXT)] * 2
    )
    turns_df = with_extra_columns(
        frame(spark, rows, "conversations"),
        "turns",
        "part",
        "TEXT",
        "conversation",
        "cost",
    )
    report_df = build_repair_report(
        repair_conversations(turns_df.repartition(3), turns_per_part=turns_per_part)
    )
    assert to_multiset(report_df) == Counter(
        reference_repair_report(*conversation)
        for conversation in group_sorted_turns(rows).items()
    )


def test_repaired_turns_are_numbered_consecutively_across_parts(spark):
    turn_counts = {None: 30, 1: 2, 2: 25, 3: 4}
    rows = [
        row
        for conv_id, num_turns in turn_counts.items()
        for row in make_random_turns(conv_id, num_turns, seed=num_turns)
    ]
    rows += [(4, turn, "user", "") for turn in range(9)]
    actual_df = explode_repaired_turns(
        repair_conversations(frame(spark, rows, "conversations"), turns_per_part=4)
    )
    assert to_multiset(actual_df.drop("old_turn")) == Counter(
        (conv_id, index, *turn)
        for conv_id, turns in group_sorted_turns(rows).items()
        for index, turn in enumerate(find_best_repair([turn[1:] for turn in turns])[2])
    )


def test_skewed_conversation_is_split_into_bounded_parts(spark):
    rows = [(7, None, "user", "Same.")] * 500 + make_random_turns(7, 500, seed=3)
    rows += [
        row
        for conv_id in range(100, 600)
        for row in make_random_turns(conv_id, 4, seed=conv_id)
    ]
    turns_df = frame(spark, rows, "conversations").repartition(4)
    assert column(group_turns(turns_df, 64).long, "size(turns)") == [40] + [64] * 15
    report_df = build_repair_report(repair_conversations(turns_df, turns_per_part=64))
    assert to_multiset(report_df) == Counter(
        reference_repair_report(*conversation)
        for conversation in group_sorted_turns(rows).items()
    )


def test_three_level_merge_of_parts_matches_reference(spark, monkeypatch):
    monkeypatch.setattr(conversation_repair, "PARTS_PER_STRETCH", 3)
    turn_counts = {None: 54, 1: 2, 2: 6, 3: 7, 4: 18, 5: 19}
    rows = [
        row
        for conv_id, num_turns in turn_counts.items()
        for row in make_random_turns(conv_id, num_turns, seed=num_turns)
    ]
    rows += [(6, turn, "user", f"Ties throughout {turn}.") for turn in range(41)]
    report_df = build_repair_report(
        repair_conversations(frame(spark, rows, "conversations"), turns_per_part=2)
    )
    assert to_multiset(report_df) == Counter(
        reference_repair_report(*conversation)
        for conversation in group_sorted_turns(rows).items()
    )


@pytest.mark.parametrize("turns_per_part", [1, 256])
def test_gap_count_is_null_on_long_overflow(spark, turns_per_part):
    rows = [
        (1, -(2**63), "user", "First."),
        (1, -5, "assistant", "Middle."),
        (1, 2**62, "user", "Last."),
    ]
    repaired_df = repair_conversations(
        frame(spark, rows, "conversations"), turns_per_part=turns_per_part
    )
    assert column(build_repair_report(repaired_df), "gaps") == [None]


def test_empty_conversation_is_reported_only_when_expected(spark):
    repaired_df = repair_conversations(frame(spark, [], "conversations"))
    assert build_repair_report(repaired_df).isEmpty()
    report_df = build_repair_report(
        repaired_df, expected=frame(spark, [(3,), (3,)], "conversations")
    )
    assert to_multiset(report_df) == {(3, 0, 0, 0, 0, 0, 0, "", sha256("")): 1}


def test_costs_must_be_positive():
    with pytest.raises(ValueError):
        EditCosts(insert=0)
