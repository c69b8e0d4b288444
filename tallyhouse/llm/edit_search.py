"""Minimum-cost edits that enforce role alternation in a conversation, found by depth-first branch-and-bound.

A segment of turns is encoded as two strings with one character per turn: ``speakers`` (``s``, ``u``, ``a`` or ``?``)
and ``faults`` (blank, duplicate, truncated or ``-``). An edit script (the audit string) has one letter per edit:
Delete, Insert, Keep or Rerole.
"""

from collections.abc import Iterator, Sequence
from math import inf
from operator import itemgetter

INSERT_COST = 3
REROLE_COST = 3
DELETE_COST = 4
TRUNCATION_COST = 3
BLANK, DUPLICATE, TRUNCATED, SOUND = "bdt-"

# Automaton states for (s?(ua)+)?. END follows START or AFTER_ASSISTANT once the conversation's last turn is consumed.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT, END = range(5)


def get_expected_turn(state: int) -> tuple[str, int]:
    """Return the next expected role and the state after its turn."""
    return (
        ("assistant", AFTER_ASSISTANT) if state == AFTER_USER else ("user", AFTER_USER)
    )


def can_reach(state: int, target_state: int) -> bool:
    """Return whether ``target_state`` is reachable from ``state``. The first two states cannot be re-entered."""
    return target_state >= min(state, AFTER_USER)


def iter_candidate_edits(
    state: int, speaker: str, fault: str
) -> Iterator[tuple[str, int, int]]:
    """Yield ``(edit, cost, next_state)`` for each valid edit at a turn. Insert does not consume the turn."""
    role, next_state = get_expected_turn(state)
    yield "D", DELETE_COST, state
    yield "I", INSERT_COST, next_state
    if fault not in (BLANK, DUPLICATE):
        penalty = TRUNCATION_COST if fault == TRUNCATED else 0
        if speaker == role[0]:
            yield "K", penalty, next_state
        else:
            if speaker == "s" and state == START:
                yield "K", penalty, AFTER_SYSTEM
            yield "R", REROLE_COST + penalty, next_state


def compute_suffix_lower_bounds(speakers: str, faults: str) -> list[int]:
    """Return a state-independent lower bound on the edit cost of each suffix.

    Each turn contributes at least the cost of its own fault. Two consecutive usable turns by the same speaker
    require an extra edit; only non-overlapping pairs are counted.
    """
    fault_costs = {
        BLANK: DELETE_COST,
        DUPLICATE: DELETE_COST,
        TRUNCATED: min(TRUNCATION_COST, DELETE_COST),
        SOUND: 0,
    }
    fault_bounds = [0] * (len(speakers) + 1)
    conflict_bounds = [0] * (len(speakers) + 1)
    next_pos = None
    for pos in reversed(range(len(speakers))):
        fault_bounds[pos], conflict_bounds[pos] = (
            fault_bounds[pos + 1] + fault_costs[faults[pos]],
            conflict_bounds[pos + 1],
        )
        if faults[pos] in (TRUNCATED, SOUND):
            if next_pos is not None and speakers[next_pos] == speakers[pos]:
                repair_cost = min(
                    INSERT_COST,
                    REROLE_COST,
                    DELETE_COST
                    - max(fault_costs[faults[pos]], fault_costs[faults[next_pos]]),
                )
                conflict_bounds[pos] = max(
                    conflict_bounds[pos], repair_cost + conflict_bounds[next_pos + 1]
                )
            next_pos = pos
    return [
        fault_bound + conflict_bound
        for fault_bound, conflict_bound in zip(fault_bounds, conflict_bounds)
    ]


def find_min_cost_edits(
    speakers: str, faults: str, entry_state: int = START, exit_state: int = END
) -> tuple[float, str]:
    """Return the minimum ``(cost, script)`` between two states, with infinite cost if no path exists.

    Trailing inserts are allowed only in a conversation's last segment. A prefix is pruned if its cost plus the suffix
    lower bound cannot beat the incumbent, or if an earlier prefix reached the same position and state at no more cost.

    The search makes two passes. The first explores the lowest bound first to establish the minimum cost quickly. The
    second explores edits alphabetically to break ties, since an earlier prefix always gives a lexicographically
    smaller script.
    """
    bounds = compute_suffix_lower_bounds(speakers, faults)
    incumbent = (inf, "")
    for branch_order in (itemgetter(0, 1), itemgetter(1)):
        stack = [(bounds[0], "", 0, entry_state)]
        min_prefix_costs = {}
        while stack:
            lower_bound, script, pos, state = stack.pop()
            cost = lower_bound - bounds[pos]
            if (lower_bound, script) >= incumbent or cost >= min_prefix_costs.get(
                (pos, state), inf
            ):
                continue
            min_prefix_costs[pos, state] = cost
            if pos < len(speakers):
                branches = iter_candidate_edits(state, speakers[pos], faults[pos])
            elif state == exit_state or (
                exit_state == END and state in (START, AFTER_ASSISTANT)
            ):
                incumbent, branches = (cost, script), ()
            else:
                branches = (
                    [("I", INSERT_COST, get_expected_turn(state)[1])]
                    if exit_state == END
                    else ()
                )
            children = [
                (
                    cost + edit_cost + bounds[pos + (edit != "I")],
                    script + edit,
                    pos + (edit != "I"),
                    next_state,
                )
                for edit, edit_cost, next_state in branches
                if can_reach(next_state, exit_state)
            ]
            stack.extend(sorted(children, key=branch_order, reverse=True))
    return incumbent


def apply_edits(
    speakers: str, faults: str, entry_state: int, script: str
) -> Iterator[tuple[int | None, str | None]]:
    """Yield each repaired turn's source position (``None`` if inserted) and new role (``None`` if unchanged)."""
    pos, state = 0, entry_state
    for edit in script:
        role, state_after_turn = get_expected_turn(state)
        if edit == "I":
            yield None, role
            state = state_after_turn
            continue
        if edit != "D":
            yield pos, role if edit == "R" else None
        state = next(
            next_state
            for op, _, next_state in iter_candidate_edits(
                state, speakers[pos], faults[pos]
            )
            if op == edit
        )
        pos += 1


def crossings(speakers: str, faults: str, is_last: bool) -> list[dict]:
    """Return a segment's minimum-cost transition for each feasible pair of states, sorted by edit script.

    No script for a segment is a prefix of another, so full scripts can be compared segment by segment.
    """
    state_pairs = [
        (source, target)
        for source in range(END)
        for target in ([END] if is_last else range(END))
    ]
    results = (
        (*find_min_cost_edits(speakers, faults, *pair), *pair)
        for pair in state_pairs
        if can_reach(*pair)
    )
    transitions = sorted(
        (script, source, target, cost)
        for cost, script, source, target in results
        if cost < inf
    )
    return [
        {"entry": source, "exit": target, "cost": cost}
        for _, source, target, cost in transitions
    ]


def compose_transitions(segments: Sequence[list[dict]]) -> list[dict]:
    """Compose the ``crossings`` of consecutive segments, recording each path's ``states`` at segment boundaries."""
    paths = {
        (entry_state, entry_state): (0, (), [entry_state]) for entry_state in range(END)
    }
    for segment in segments:
        next_paths = {}
        for (entry_state, current_state), (cost, ranks, states) in paths.items():
            for rank, step in enumerate(segment):
                if step["entry"] == current_state:
                    path = (
                        cost + step["cost"],
                        (*ranks, rank),
                        [*states, step["exit"]],
                    )
                    next_paths[entry_state, step["exit"]] = min(
                        path, next_paths.get((entry_state, step["exit"]), path)
                    )
        paths = next_paths
    sorted_paths = sorted(paths.values(), key=lambda path: path[1])
    return [
        {"entry": states[0], "exit": states[-1], "cost": cost, "states": states}
        for cost, _, states in sorted_paths
    ]
