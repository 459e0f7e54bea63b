"""Find the minimum-cost edits that make a sequence of turns well formed, using iterative-deepening A* (IDA*).

See Korf, "Depth-first iterative-deepening: an optimal admissible tree search" (1985). A sequence is well formed if
its role initials match ``(s?(ua)+)?``. The search operates on a *shape* string with two characters per turn: the role
initial (``s``, ``u``, ``a`` or ``?``), then a status: ``.`` (valid), ``~`` (truncated) or ``x`` (must be deleted).
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from metrogauge.session import register_module_by_value

register_module_by_value(__name__)

# States are named after the role of the last retained turn. START and ASSISTANT are the accepting states.
START, SYSTEM, USER, ASSISTANT, END = range(5)
OPEN_STATES = (START, SYSTEM, USER, ASSISTANT)

# Cost per edit code, in ASCII order: Delete, Insert, Keep, Reassign role. Retaining a truncated turn costs 1 extra.
COSTS = {"D": 3, "I": 2, "K": 0, "R": 2}

_KEEP_TRANSITIONS = {
    (START, "s"): SYSTEM,
    (START, "u"): USER,
    (SYSTEM, "u"): USER,
    (USER, "a"): ASSISTANT,
    (ASSISTANT, "u"): USER,
}
_STATE_BY_ROLE = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
# Minimum extra cost of editing a turn instead of keeping it.
_MIN_EDIT_COST = 2


class EditStep(NamedTuple):
    edit: str
    cost: int
    # The number of turns consumed after this edit, and the resulting state.
    done: int
    state: int


class SegmentPath(NamedTuple):
    """The minimum-cost path through a segment of turns from an entry state to a goal state."""

    entry: int
    goal: int
    cost: int
    # The states at segment boundaries, if the path spans multiple segments.
    via: tuple[int, ...] = ()


class _EditSearch:
    """IDA* search for one shape and goal that reuses learned lower bounds across entry states."""

    def __init__(self, shape: str, goal: int):
        self._shape, self._turns = shape, len(shape) // 2
        self._goals = (START, ASSISTANT) if goal == END else (goal,)
        self._estimates = _compute_lower_bounds(shape, goal)
        # Transposition table: maps each node where the search failed to the tighter lower bound that it established.
        self._failed: dict[tuple[int, int], float] = {}

    def path_from(self, entry: int) -> list[EditStep] | None:
        """Search from ``entry``, raising the cost limit after each failed iteration. Return None if no path exists."""
        while (cost_limit := self._still_to_pay(0, entry)) < math.inf:
            if (path := self._first_path_within(entry, cost_limit)) is not None:
                return path
        return None

    def _still_to_pay(self, position: int, state: int) -> float:
        return self._failed.get((position, state), self._estimates[position][state])

    def _outlook(self, step: EditStep) -> float:
        return step.cost + self._still_to_pay(step.done, step.state)

    def _first_path_within(
        self, entry: int, cost_limit: float
    ) -> list[EditStep] | None:
        path, successor_stack, budget = (
            [EditStep("", 0, 0, entry)],
            [_candidate_steps(self._shape, 0, entry)],
            cost_limit,
        )
        while path:
            if path[-1].done == self._turns and path[-1].state in self._goals:
                return path[1:]
            if step := next(
                (step for step in successor_stack[-1] if self._outlook(step) <= budget),
                None,
            ):
                path.append(step)
                successor_stack.append(
                    _candidate_steps(self._shape, step.done, step.state)
                )
                budget -= step.cost
            else:
                _, cost, position, state = path.pop()
                successor_stack.pop()
                budget += cost
                self._failed[position, state] = min(
                    map(self._outlook, _candidate_steps(self._shape, position, state))
                )
        return None


def cheapest_edits(
    shape: str, entry: int = START, goal: int = END
) -> list[EditStep] | None:
    """Return the minimum-cost path from ``entry`` to ``goal``, or None if no path exists.

    Ties are broken lexicographically by edit code. Each iteration searches depth first in edit code order and
    backtracks when the cost so far plus a lower bound on the remaining cost exceeds the limit, so the first path found
    is optimal. A failed node is revisited only with a larger budget.
    """
    return _EditSearch(shape, goal).path_from(entry)


def crossings(
    shape: str, entries: Sequence[int], goals: Sequence[int]
) -> list[SegmentPath]:
    """Return the best path through a conversation segment per reachable (entry, goal) pair, sorted by edit codes."""
    searches = {goal: _EditSearch(shape, goal) for goal in goals}
    paths = {
        (entry, goal): searches[goal].path_from(entry)
        for entry in entries
        for goal in goals
    }
    sorted_paths = sorted(
        (path, endpoints) for endpoints, path in paths.items() if path is not None
    )
    return [
        SegmentPath(*endpoints, sum(step.cost for step in path))
        for path, endpoints in sorted_paths
    ]


def chain(
    first: Sequence[SegmentPath], second: Sequence[SegmentPath]
) -> list[SegmentPath]:
    """Combine the ``crossings`` of two consecutive segments into minimum-cost paths, preserving edit code order."""
    best_paths: dict[tuple[int, int], SegmentPath] = {}
    for head in first:
        for tail in second:
            endpoints = (head.entry, tail.goal)
            cost = head.cost + tail.cost
            if head.goal == tail.entry and (
                endpoints not in best_paths or cost < best_paths[endpoints].cost
            ):
                best_paths.pop(endpoints, None)
                best_paths[endpoints] = SegmentPath(
                    *endpoints, cost, (*head.via, head.goal, *tail.via)
                )
    return list(best_paths.values())


def _candidate_steps(shape: str, position: int, state: int) -> Iterator[EditStep]:
    """Yield the valid edits in edit code order. The state determines the next role, so edits do not specify one."""
    next_state = ASSISTANT if state == USER else USER
    role, status = shape[2 * position : 2 * position + 2] or (None, None)
    if status:
        yield EditStep("D", COSTS["D"], position + 1, state)
    yield EditStep("I", COSTS["I"], position, next_state)
    if status and status != "x":
        if (state, role) in _KEEP_TRANSITIONS:
            yield EditStep(
                "K",
                COSTS["K"] + (status == "~"),
                position + 1,
                _KEEP_TRANSITIONS[state, role],
            )
        yield EditStep("R", COSTS["R"] + (status == "~"), position + 1, next_state)


def _compute_lower_bounds(shape: str, goal: int) -> list[list[float]]:
    """Compute the admissible heuristic: a lower bound on the remaining cost, indexed by turns consumed and state.

    The bound is the unavoidable cost of the remaining invalid and truncated turns, plus one edit for each of a set of
    non-overlapping role conflicts between adjacent turns.
    """
    num_turns = len(shape) // 2
    if goal in (START, SYSTEM):
        # These goals are reachable only by deleting all turns, or all but one system turn.
        retained_counts = [
            goal - state if state <= goal else -math.inf for state in OPEN_STATES
        ]
        return [
            [COSTS["D"] * max(remaining - n, 0) for n in retained_counts]
            for remaining in range(num_turns, -1, -1)
        ]

    bounds = [[0] * len(OPEN_STATES)]
    # Scan backwards. ``conflicts`` counts from the next retainable turn, and ``tail_conflicts`` from the one after it.
    fixed_cost, conflicts, tail_conflicts, next_role = 0, 0, 0, None
    for role, status in zip(shape[-2::-2], shape[::-2]):
        fixed_cost += COSTS["D"] if status == "x" else status == "~"
        if status != "x":
            is_compatible = (
                next_role is None
                or (_STATE_BY_ROLE.get(role), next_role) in _KEEP_TRANSITIONS
            )
            conflicts, tail_conflicts, next_role = (
                conflicts if is_compatible else tail_conflicts + 1,
                conflicts,
                role,
            )
        edit_counts = [
            (
                conflicts
                if next_role is None or (state, next_role) in _KEEP_TRANSITIONS
                else tail_conflicts + 1
            )
            for state in OPEN_STATES
        ]
        bounds.append([fixed_cost + _MIN_EDIT_COST * n for n in edit_counts])
    return bounds[::-1]
