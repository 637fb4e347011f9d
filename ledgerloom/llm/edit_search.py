"""Find the minimum-cost edits that make a role sequence match ``(s?(ua)+)?``, using depth-first branch and bound.

A *state* is the initial of the most recent role. An *audit* is an edit script with one letter per edit: Keep, Rerole
(change the role), Delete or Insert. The state determines whether user or assistant is expected next, so an audit
fully specifies a repair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import astuple, dataclass
from functools import lru_cache
from math import inf
from operator import attrgetter
from typing import Any, NamedTuple

ROLES = {"u": "user", "a": "assistant"}
START, END = "^", "$"
STATES = (START, "s", "u", "a")

# Single-character fault codes. Each turn is assigned the first fault that applies.
SOUND = "-"
BLANK = "b"
DUPLICATE = "d"
TRUNCATED = "t"

# (first state, last state, cost) of a path through a sequence of turns.
Transition = tuple[str, str, int]

_VALID_ROLE_PAIRS = {"^s", "^u", "su", "ua", "au"}
_CLOSING_INSERTS = {START: "", "s": "II", "u": "I", "a": ""}
# A conversation never returns to an earlier phase.
_PHASES = {START: 0, "s": 1, "u": 2, "a": 2, END: 3}


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit. Keeping a turn is free, but any truncated turn that is not deleted adds ``truncation``."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncation: int = 3

    def __post_init__(self) -> None:
        if min(astuple(self)) < 1:
            raise ValueError("every cost must be positive")


class EditPlan(NamedTuple):
    """An edit script with its cost and resulting state. Plans compare as tuples, and smaller is better."""

    cost: int
    audit: str
    state: str


@lru_cache(maxsize=1 << 15)
def cheapest_plan(
    initials: str, faults: str, first: str, last: str, costs: EditCosts
) -> EditPlan | None:
    """Return the minimum-cost plan from state ``first`` to state ``last``, or None if none exists.

    If ``last`` is ``END``, turns are inserted as needed to complete the conversation. Ties are broken by the
    lexicographically smallest audit.
    """
    search = _EditSearch(initials, faults, first, last, costs)
    greedy_plan = next(
        search.improvements(attrgetter("cost"), EditPlan(inf, "", last)), None
    )
    if greedy_plan is None:
        return None
    # Searching in audit order revisits a node only at a lower cost, so ties cannot cause redundant work.
    return min([greedy_plan, *search.improvements(attrgetter("audit"), greedy_plan)])


def crossings(
    initials: str,
    faults: str,
    is_first_part: bool,
    is_last_part: bool,
    costs: EditCosts,
) -> list[Transition]:
    """Return a part's minimum-cost transition for each feasible pair of first and last states, sorted by audit."""
    state_pairs = [
        (first, last)
        for first in ([START] if is_first_part else STATES)
        for last in ([END] if is_last_part else STATES)
    ]
    plans = [
        (cheapest_plan(initials, faults, first, last, costs), first)
        for first, last in state_pairs
    ]
    feasible = sorted(
        (plan.audit, first, plan.state, plan.cost) for plan, first in plans if plan
    )
    return [entry[1:] for entry in feasible]


def compose_transitions(parts: Sequence[Sequence[Transition]]) -> list[Transition]:
    """Compose the transitions of consecutive parts into those of a single combined part.

    A part's audits from the same state are prefix-free, so concatenated audits can be compared part by part.
    """
    composed = list(parts[0])
    for part in parts[1:]:
        candidates = [
            (first, last, cost + part_cost)
            for first, boundary, cost in composed
            for start, last, part_cost in part
            if start == boundary
        ]
        best_indices: dict[tuple[str, str], int] = {}
        for i in sorted(range(len(candidates)), key=lambda i: candidates[i][2]):
            best_indices.setdefault(candidates[i][:2], i)
        composed = [candidates[i] for i in sorted(best_indices.values())]
    return composed


def find_best_state_path(
    parts: Sequence[Sequence[Transition]], start: str, end: str
) -> list[tuple[str, str]]:
    """Return each part's first and last state on the minimum-cost path from ``start`` to ``end``."""
    cost_to_end, successors = {end: 0}, []
    for part in reversed(parts):
        best: dict[str, tuple[float, str]] = {}
        for first, last, cost in part:
            if (total := cost + cost_to_end.get(last, inf)) < best.get(first, (inf,))[
                0
            ]:
                best[first] = total, last
        cost_to_end = {first: total for first, (total, _) in best.items()}
        successors.append({first: last for first, (_, last) in best.items()})
    states = [start]
    for successor in reversed(successors):
        states.append(successor[states[-1]])
    return list(zip(states, states[1:]))


def apply_edits(
    initials: str, first: str, audit: str
) -> Iterator[tuple[int | None, str | None]]:
    """Yield each output turn's original index (None if inserted) and new role (None if unchanged)."""
    index, state = 0, first
    for edit in audit:
        if edit == "K":
            state = initials[index]
            yield index, None
        elif edit != "D":
            state = _next_expected_role(state)
            yield index if edit == "R" else None, ROLES[state]
        index += edit != "I"


class _EditSearch:
    """Branch-and-bound search over the edits of a turn sequence. A node is a turn index (``place``) and a state."""

    def __init__(
        self, initials: str, faults: str, first: str, last: str, costs: EditCosts
    ) -> None:
        self._turns = list(zip(initials, faults))
        self._first = first
        self._last = last
        self._costs = costs
        self._bounds = suffix_lower_bounds(initials, faults, costs)

    def improvements(
        self, sort_key: Callable[[EditPlan], Any], incumbent: EditPlan
    ) -> Iterator[EditPlan]:
        """Yield successive improvements on ``incumbent``, trying edits in ``sort_key`` order. The last is optimal."""
        best_prefixes: dict[tuple[int, str], EditPlan] = {}
        stack = [(0, EditPlan(0, "", self._first))]
        while stack:
            place, prefix = stack.pop()
            best_prefix = best_prefixes.get((place, prefix.state))
            if (
                best_prefix
                and best_prefix <= prefix
                or self._cannot_beat(incumbent, place, prefix)
            ):
                continue
            best_prefixes[place, prefix.state] = prefix
            if place < len(self._turns):
                for move in sorted(
                    _moves(prefix.state, *self._turns[place], self._costs),
                    key=sort_key,
                    reverse=True,
                ):
                    stack.append(
                        (
                            place + 1,
                            EditPlan(
                                prefix.cost + move.cost,
                                prefix.audit + move.audit,
                                move.state,
                            ),
                        )
                    )
            elif (plan := self._completed(prefix)) and plan < incumbent:
                incumbent = plan
                yield plan

    def _cannot_beat(self, incumbent: EditPlan, place: int, prefix: EditPlan) -> bool:
        # The suffix bounds include an edit for every system turn, but a leading system turn needs none.
        lower_bound = (
            prefix.cost
            + self._bounds[place]
            - (self._costs.rerole if prefix.state == START else 0)
        )
        return (
            _PHASES[prefix.state] > _PHASES[self._last]
            or (lower_bound, prefix.audit) > incumbent[:2]
        )

    def _completed(self, prefix: EditPlan) -> EditPlan | None:
        if self._last != END:
            return prefix if prefix.state == self._last else None
        inserts = _CLOSING_INSERTS[prefix.state]
        return EditPlan(
            prefix.cost + self._costs.insert * len(inserts), prefix.audit + inserts, END
        )


def suffix_lower_bounds(initials: str, faults: str, costs: EditCosts) -> list[int]:
    """Return a lower bound on the repair cost of each suffix of the turns, assuming the state is past ``START``.

    The bound sums the minimum cost of each turn's fault, one edit per turn that is neither user nor assistant, and
    one edit per disjoint pair of adjacent turns with the same role.
    """
    bounds, unpaired = [0], None
    for initial, fault in zip(reversed(initials), reversed(faults)):
        if fault in (BLANK, DUPLICATE):
            bounds.append(bounds[-1] + costs.delete)
            continue
        turn_cost = min(costs.truncation, costs.delete) if fault == TRUNCATED else 0
        edit_cost = min(costs.rerole, costs.delete - turn_cost)
        if initial not in ROLES:
            turn_cost, unpaired = turn_cost + edit_cost, None
        elif unpaired and unpaired[0] == initial:
            turn_cost = turn_cost + min(costs.insert, edit_cost, unpaired[1])
            unpaired = None
        else:
            unpaired = initial, edit_cost
        bounds.append(bounds[-1] + turn_cost)
    return bounds[::-1]


@lru_cache(maxsize=1 << 10)
def _moves(
    state: str, initial: str, fault: str, costs: EditCosts
) -> tuple[EditPlan, ...]:
    """Return the valid edits for one turn, with and without a preceding insert. Two consecutive inserts never help."""
    truncation_cost = costs.truncation if fault == TRUNCATED else 0
    moves = []
    for cost, audit, prev_state in (
        EditPlan(0, "", state),
        EditPlan(costs.insert, "I", _next_expected_role(state)),
    ):
        moves.append(EditPlan(cost + costs.delete, audit + "D", prev_state))
        if fault not in (BLANK, DUPLICATE):
            if prev_state + initial in _VALID_ROLE_PAIRS:
                moves.append(EditPlan(cost + truncation_cost, audit + "K", initial))
            if initial != _next_expected_role(prev_state):
                moves.append(
                    EditPlan(
                        cost + truncation_cost + costs.rerole,
                        audit + "R",
                        _next_expected_role(prev_state),
                    )
                )
    return tuple(moves)


def _next_expected_role(state: str) -> str:
    return "a" if state == "u" else "u"
