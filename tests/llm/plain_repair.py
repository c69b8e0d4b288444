"""Reference implementations of conversation repair, using exhaustive search and dynamic programming."""

import hashlib
import re
from collections.abc import Iterator, Sequence

WHITESPACE = " \t\n\x0b\x0c\r"
VALID_ROLE_SEQUENCE = re.compile("(s?(ua)+)?")
VALID_ROLE_PREFIX = re.compile("s?(ua)*u?")
Message = tuple[str, str]


def detect_faults(messages: Sequence[Message]) -> list[str | None]:
    def detect_fault(index: int, text: str) -> str | None:
        if not text.strip(WHITESPACE):
            return "blank"
        if messages[index] in messages[:index]:
            return "duplicate"
        return None if text.rstrip(WHITESPACE)[-1] in ".!?" else "truncated"

    return [detect_fault(index, text) for index, (_, text) in enumerate(messages)]


def _role_initials(messages: Sequence[Message]) -> str:
    return "".join(role[:1] or "?" for role, _ in messages)


def _candidate_edits(
    message: Message | None, fault: str | None
) -> Iterator[tuple[int, str, list[Message]]]:
    yield from ((3, "I", [(role, "")]) for role in ("user", "assistant"))
    if message:
        yield 4, "D", []
        if fault in (None, "truncated"):
            penalty = 3 * bool(fault)
            yield penalty, "K", [message]
            yield from (
                (3 + penalty, "R", [(role, message[1])])
                for role in ("user", "assistant")
            )


def repair_by_enumeration(
    messages: Sequence[Message],
) -> tuple[int, str, list[Message]]:
    """Find the minimum-cost repair by enumerating all edit scripts with at most two consecutive inserts."""
    faults = [*detect_faults(messages), None]

    def enumerate_scripts(
        index: int, cost: int, script: str, repaired: list[Message]
    ) -> Iterator[tuple]:
        if not VALID_ROLE_PREFIX.fullmatch(_role_initials(repaired)) or script.endswith(
            "III"
        ):
            return
        if index == len(messages) and VALID_ROLE_SEQUENCE.fullmatch(
            _role_initials(repaired)
        ):
            yield cost, script, repaired
        for edit_cost, edit, emitted in _candidate_edits(
            [*messages, None][index], faults[index]
        ):
            yield from enumerate_scripts(
                index + (edit != "I"),
                cost + edit_cost,
                script + edit,
                repaired + emitted,
            )

    return min(enumerate_scripts(0, 0, "", []))


def repair_by_dynamic_programming(
    messages: Sequence[Message],
) -> tuple[int, str, list[Message]]:
    """Find the minimum-cost repair by computing the best edit script for each suffix and preceding role."""
    transitions = {"": "su", "s": "u", "u": "a", "a": "u"}
    next_best = {}
    for message, fault in reversed(
        [*zip(messages, detect_faults(messages)), (None, None)]
    ):
        current_best = {} if message else {"": (0, "", []), "a": (0, "", [])}
        for prev_role in [*transitions] * 3:
            for edit_cost, edit, emitted in _candidate_edits(message, fault):
                suffix_repair = (current_best if edit == "I" else next_best).get(
                    _role_initials(emitted) or prev_role
                )
                if suffix_repair and _role_initials(emitted) in transitions[prev_role]:
                    candidate = (
                        edit_cost + suffix_repair[0],
                        edit + suffix_repair[1],
                        emitted + suffix_repair[2],
                    )
                    current_best[prev_role] = min(
                        candidate, current_best.get(prev_role, candidate)
                    )
        next_best = current_best
    return next_best[""]


def report(rows: Sequence[tuple[int | None, str | None, str | None]]) -> tuple:
    """Return the fault counts, repair cost, edit script and digest for one conversation's (turn, role, text) rows."""
    sorted_rows = sorted(
        (turn is not None, turn or 0, role or "", text or "")
        for turn, role, text in rows
    )
    messages = [row[2:] for row in sorted_rows]
    turns = {turn for turn, _, _ in rows if turn is not None}
    cost, script, repaired = repair_by_dynamic_programming(messages)
    initials = _role_initials(messages)
    return (
        max(turns) - min(turns) + 1 - len(turns) if turns else 0,
        *map(detect_faults(messages).count, ("blank", "duplicate", "truncated")),
        sum(
            prev_role + next_role not in ("su", "ua", "au")
            for prev_role, next_role in zip(initials, initials[1:])
        ),
        cost,
        script,
        hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest(),
    )
