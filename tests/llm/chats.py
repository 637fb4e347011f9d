"""Synthetic conversations and pure-Python reference implementations of conversation repair and chat formatting."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

from ledgerloom.llm.edit_search import EditCosts

WHITESPACE_CHARS = " \t\n\x0b\x0c\r"
VALID_ROLES_PATTERN = re.compile("(s?(ua)+)?")
VALID_ROLES_PREFIX_PATTERN = re.compile("s?(ua)*u?")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def make_random_turns(conv_id: int | None, num_turns: int, seed: int) -> list[tuple]:
    """Generate a conversation with frequent faults of every type and missing, null or duplicate turn numbers."""
    rng = random.Random(seed)
    roles = ["user"] * 4 + ["assistant"] * 4 + ["system", "tool", "agent", "", None]
    texts = ["Again.", "Again.", " \t\n", "", None]

    def random_text(index: int) -> str | None:
        return rng.choice(
            texts
            + [
                f"Line {index}{suffix}"
                for suffix in (".", "!", "? \n", ".", ".", ".", "", " …")
            ]
        )

    turn_numbers = [
        None if rng.random() < 0.05 else rng.randrange(2 * num_turns)
        for _ in range(num_turns)
    ]
    return [
        (conv_id, turn_number, rng.choice(roles), random_text(index))
        for index, turn_number in enumerate(turn_numbers)
    ]


def group_sorted_turns(rows: Iterable[Sequence]) -> dict[int | None, list[tuple]]:
    """Group rows by conversation ID into sorted lists of (turn number, role, text)."""
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn, role or "", text or ""))
    for turns in conversations.values():
        turns.sort(
            key=lambda turn: (
                turn[0] is not None,
                turn[0] or 0,
                turn[1].encode(),
                turn[2].encode(),
            )
        )
    return conversations


def find_turn_faults(messages: Sequence[tuple[str, str]]) -> list[str | None]:
    def classify_fault(index: int, text: str) -> str | None:
        if not text.strip(WHITESPACE_CHARS):
            return "blank"
        if messages[index] in messages[:index]:
            return "duplicate"
        return None if text.strip(WHITESPACE_CHARS)[-1] in ".!?" else "truncated"

    return [classify_fault(index, text) for index, (_, text) in enumerate(messages)]


def find_best_repair(
    messages: Sequence[tuple[str, str]],
    costs: EditCosts = EditCosts(),
    exhaustive: bool = False,
) -> tuple:
    """Return the cost, audit string and turns of the minimum-cost repair, allowing up to two inserts per gap.

    Unless ``exhaustive`` is set, candidates are pruned after each turn to the best one for each final role.
    """

    def encode_roles(turns: tuple) -> str:
        return "".join(role[:1] or "?" for role, _ in turns)

    def prune(repairs: Iterable[tuple]) -> list[tuple]:
        repairs = sorted(
            (
                repair
                for repair in repairs
                if VALID_ROLES_PREFIX_PATTERN.fullmatch(encode_roles(repair[2]))
            ),
            reverse=True,
        )
        return (
            repairs
            if exhaustive
            else list(
                {encode_roles(repair[2][-1:]): repair for repair in repairs}.values()
            )
        )

    def expand_inserts(repairs: Iterable[tuple]) -> Iterator[tuple]:
        for cost, audit, turns in repairs:
            for roles in (
                (),
                ("user",),
                ("assistant",),
                ("user", "assistant"),
                ("assistant", "user"),
            ):
                inserted = tuple((role, "") for role in roles)
                yield cost + costs.insert * len(roles), audit + "I" * len(
                    roles
                ), turns + inserted

    def expand_edits(
        repairs: Iterable[tuple], role: str, text: str, fault: str | None
    ) -> Iterator[tuple]:
        for cost, audit, turns in repairs:
            yield cost + costs.delete, audit + "D", turns
            if fault not in ("blank", "duplicate"):
                cost += costs.truncation if fault else 0
                yield cost, audit + "K", (*turns, (role, text))
                yield from (
                    (cost + costs.rerole, audit + "R", (*turns, (new_role, text)))
                    for new_role in ("user", "assistant")
                )

    repairs = [(0, "", ())]
    for (role, text), fault in zip(messages, find_turn_faults(messages)):
        repairs = prune(expand_edits(expand_inserts(repairs), role, text, fault))
    return min(
        repair
        for repair in expand_inserts(repairs)
        if VALID_ROLES_PATTERN.fullmatch(encode_roles(repair[2]))
    )


def reference_repair_report(
    conv_id: int | None, turns: Sequence[tuple], costs: EditCosts = EditCosts()
) -> tuple:
    turn_numbers = {turn[0] for turn in turns} - {None}
    messages = [turn[1:] for turn in turns]
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    fault_counts = [
        find_turn_faults(messages).count(fault)
        for fault in ("blank", "duplicate", "truncated")
    ]
    illegal_transitions = sum(
        prev[0][:1] + curr[0][:1] not in ("su", "ua", "au")
        for prev, curr in pairwise(messages)
    )
    cost, audit, repaired = find_best_repair(messages, costs)
    return (
        conv_id,
        gaps,
        *fault_counts,
        illegal_transitions,
        cost,
        audit,
        sha256("\n".join(map(":".join, repaired))),
    )


def reference_chat_report(conv_id: int | None, turns: Sequence[tuple]) -> tuple:
    loss_text = "".join(text for _, role, text in turns if role == "assistant")
    transcript = "".join(f"{role}\n{text}\n" for _, role, text in turns)
    return conv_id, len(turns), sha256(transcript), len(loss_text), sha256(loss_text)
