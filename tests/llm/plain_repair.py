"""Pure-Python reference for conversation repair, using brute force or dynamic programming."""

import hashlib
import re
from collections.abc import Iterator
from itertools import pairwise, product

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}
_NEW_ROLES = ("user", "assistant")

Message = tuple[str, str]
Repair = tuple[int, str, tuple[Message, ...]]


def find_faults(messages: list[Message]) -> list[str | None]:
    """Return each message's first fault, or ``None`` if it has none."""
    faults, seen = [], set()
    for role, text in messages:
        if not text.strip(_WHITE_SPACE):
            faults.append("blank")
        elif (role, text) in seen:
            faults.append("duplicate")
        else:
            faults.append(
                None if text.rstrip(_WHITE_SPACE)[-1] in ".!?" else "truncated"
            )
        seen.add((role, text))
    return faults


def _generate_message_edits(message: Message, fault: str | None) -> Iterator[Repair]:
    yield _COSTS["D"], "D", ()
    if fault not in ("blank", "duplicate"):
        penalty = fault == "truncated"
        yield _COSTS["K"] + penalty, "K", (message,)
        yield from (
            (_COSTS["R"] + penalty, "R", ((role, message[1]),)) for role in _NEW_ROLES
        )


def _list_edit_choices(messages: list[Message]) -> list[list[Repair]]:
    """List candidate edits per gap and message. Three consecutive inserts are never optimal."""
    runs = [(), *zip(_NEW_ROLES), _NEW_ROLES, _NEW_ROLES[::-1]]
    inserts = [
        (_COSTS["I"] * len(r), "I" * len(r), tuple((role, "") for role in r))
        for r in runs
    ]
    choices = [inserts]
    for message, fault in zip(messages, find_faults(messages)):
        choices += [list(_generate_message_edits(message, fault)), inserts]
    return choices


def _combine_repairs(steps: tuple[Repair, ...]) -> Repair:
    costs, audits, outputs = zip(*steps)
    return sum(costs), "".join(audits), sum(outputs, ())


def _role_initials(messages) -> str:
    return "".join(role[:1] or " " for role, _ in messages)


def _is_valid_repair(repair: Repair) -> bool:
    return bool(re.fullmatch("(s?(ua)+)?", _role_initials(repair[2])))


def repair_by_brute_force(messages: list[Message]) -> Repair:
    """Return the optimal repair by exhaustive search. Only feasible for short conversations."""
    return min(
        filter(
            _is_valid_repair,
            map(_combine_repairs, product(*_list_edit_choices(messages))),
        )
    )


def repair_by_dynamic_programming(messages: list[Message]) -> Repair:
    """Return the optimal repair, keeping the best prefix ending in each role at every step."""
    best_prefixes = [(0, "", ())]
    for edits in _list_edit_choices(messages):
        best_by_last_role = {}
        for repair in sorted(map(_combine_repairs, product(best_prefixes, edits))):
            if re.fullmatch("s?(ua)*u?", initials := _role_initials(repair[2])):
                best_by_last_role.setdefault(initials[-1:], repair)
        best_prefixes = best_by_last_role.values()
    return min(filter(_is_valid_repair, best_prefixes))


def build_report(rows: list[tuple]) -> tuple:
    """Build a conversation's report, excluding its ID, from its ``(turn, role, text)`` rows."""
    sorted_rows = sorted(
        (n is not None, n or 0, role or "", text or "") for n, role, text in rows
    )
    messages = [(role, text) for _, _, role, text in sorted_rows]
    turn_numbers = {turn for turn, _, _ in rows if turn is not None}
    cost, audit, repaired = repair_by_dynamic_programming(messages)
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(find_faults(messages).count, ("blank", "duplicate", "truncated")),
        sum(
            a + b not in ("su", "ua", "au")
            for a, b in pairwise(_role_initials(messages))
        ),
        cost,
        audit,
        hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest(),
    )
