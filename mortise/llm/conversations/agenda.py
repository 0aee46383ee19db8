"""Minimum-cost conversation repair as a lightest derivation in a weighted hypergraph (Knuth, 1977).

A finite automaton accepts the valid role sequences. The item ``(entry, position, state)`` means
that the rows before ``position`` can be edited to take the automaton from ``entry`` to ``state``.
Its weight is ``(cost, audit)``. Extending an item with an :class:`EditPath` adds the path's cost
and appends its audit string. This operation is monotone and never decreases the weight, so the
minimum-weight item on the agenda (a priority queue) is final once it is popped.

An edit path is either a single row edit or, one level up, a complete derivation over many rows.
"""

import heapq
from collections.abc import Iterable, Iterator, Sequence
from functools import cache
from typing import NamedTuple

START, INSTRUCTED, ASKED, ANSWERED, DONE = range(5)

KEEP, REROLE, DELETE, INSERT = "KRDI"
EDIT_COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATION_COST = 1

# A row is encoded as the initial of its role or as OTHER, in upper case if it is truncated.
ROLES, OTHER, UNUSABLE, END = "sua", "o", "-", "$"
FIRST_RANK = ord("A")

_OPEN_STATES = (START, INSTRUCTED, ASKED, ANSWERED)
_ROLE_TRANSITIONS = {
    (START, "s"): INSTRUCTED,
    (START, "u"): ASKED,
    (INSTRUCTED, "u"): ASKED,
    (ANSWERED, "u"): ASKED,
    (ASKED, "a"): ANSWERED,
}


class EditPath(NamedTuple):
    """A sequence of edits that takes the automaton from one state to another."""

    audit: str
    cost: int
    entry: int
    exit: int


# The edit paths available at one position, each with the number of positions it advances.
_EditChoices = Sequence[tuple[EditPath, int]]


@cache
def _get_edit_choices(row: str) -> _EditChoices:
    choices = []
    penalty = TRUNCATION_COST * row.isupper()
    for state in _OPEN_STATES:
        next_state = ANSWERED if state == ASKED else ASKED
        choices.append((EditPath(INSERT, EDIT_COSTS[INSERT], state, next_state), 0))
        if row == END:
            if state in (START, ANSWERED):
                choices.append((EditPath("", 0, state, DONE), 1))
            continue
        choices.append((EditPath(DELETE, EDIT_COSTS[DELETE], state, state), 1))
        if row != UNUSABLE:
            choices.append(
                (EditPath(REROLE, EDIT_COSTS[REROLE] + penalty, state, next_state), 1)
            )
        if (keep_state := _ROLE_TRANSITIONS.get((state, row.lower()))) is not None:
            choices.append(
                (EditPath(KEEP, EDIT_COSTS[KEEP] + penalty, state, keep_state), 1)
            )
    return tuple(choices)


def _iter_finalized_goals(
    choices: Sequence[_EditChoices], entry_states: Iterable[int]
) -> Iterator[EditPath]:
    """Yield the paths that cover all positions as they are finalized, lowest weight first."""
    agenda = [(0, "", state, 0, state) for state in sorted(entry_states)]
    finalized = set()
    while agenda:
        cost, audit, entry, position, state = heapq.heappop(agenda)
        if (entry, position, state) in finalized:
            continue
        finalized.add((entry, position, state))
        if position == len(choices):
            yield EditPath(audit, cost, entry, state)
            continue
        for path, advance in choices[position]:
            next_item = entry, position + advance, path.exit
            if path.entry == state and next_item not in finalized:
                heapq.heappush(
                    agenda, (cost + path.cost, audit + path.audit, *next_item)
                )


def _find_min_cost_paths(
    choices: Sequence[_EditChoices], from_start: bool
) -> list[EditPath]:
    paths = []
    for path in _iter_finalized_goals(choices, [START] if from_start else _OPEN_STATES):
        paths.append(path)
        if from_start and path.exit == DONE:
            break
    return sorted(paths)


def ways_through_rows(rows: str, from_start: bool) -> list[EditPath]:
    """Return the minimum-cost edit path through the rows for each state pair, sorted by audit.

    A complete conversation (``from_start`` and ending in ``END``) yields exactly one path.
    """
    return _find_min_cost_paths([_get_edit_choices(row) for row in rows], from_start)


def ways_through_spans(
    spans: Iterable[Sequence[EditPath]], from_start: bool
) -> list[EditPath]:
    """Chain the edit paths of consecutive spans.

    Each resulting audit has one letter per span, encoding the rank of the path selected there.
    Turns are only inserted before a row, so no audit of an inner span is a prefix of another.
    The ranks therefore sort in the same order as the full audit strings would.
    """
    choices = [
        [
            (path._replace(audit=chr(rank)), 1)
            for rank, path in enumerate(paths, FIRST_RANK)
        ]
        for paths in spans
    ]
    return _find_min_cost_paths(choices, from_start)
