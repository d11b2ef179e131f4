"""Pure-Python reference implementations of conversation repair, used to verify the distributed version."""

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import pairwise

# Transition table for `(s?(ua)+)?`: maps the initial of the previous role to the initials allowed next.
ALLOWED_NEXT_ROLES = {"": "su", "s": "u", "u": "a", "a": "u"}
ROLES = ("user", "assistant")

Repair = tuple[int, str, list[str]]


def with_faults(messages: list[tuple[str, str]]) -> list[tuple[str, str, str | None]]:
    checked, seen = [], set()
    for role, text in messages:
        visible_chars = re.findall(r"[^\x20\x09-\x0D]", text)
        is_truncated = visible_chars and visible_chars[-1] not in ".!?"
        fault = (
            "blank"
            if not visible_chars
            else (
                "duplicate"
                if (role, text) in seen
                else "truncated" if is_truncated else None
            )
        )
        checked.append((role, text, fault))
        seen.add((role, text))
    return checked


def choices(role: str, text: str, fault: str | None) -> list[Repair]:
    """Return the cost, operation code and output lines of each candidate edit of a message."""
    if fault in ("blank", "duplicate"):
        return [(3, "D", [])]
    penalty = int(fault == "truncated")
    return [
        (3, "D", []),
        (penalty, "K", [f"{role}:{text}"]),
        *((2 + penalty, "R", [f"{new_role}:{text}"]) for new_role in ROLES),
    ]


def by_trying_everything(checked: list[tuple]) -> Repair:
    """Find the optimal edit script by brute force, with up to two insertions per gap and roles validated by regex."""

    def generate_scripts(
        remaining: list[tuple], cost: int, script: str, lines: list[str]
    ) -> Iterator[Repair]:
        initials = "".join(line[0] for line in lines)
        if not remaining and re.fullmatch("(s?(ua)+)?", initials):
            yield cost, script, lines
        if re.fullmatch("s?(ua)*u?", initials):
            for role in () if script.endswith("II") else ROLES:
                yield from generate_scripts(
                    remaining, cost + 2, script + "I", [*lines, f"{role}:"]
                )
            for edit_cost, op, edit_lines in (
                choices(*remaining[0]) if remaining else ()
            ):
                yield from generate_scripts(
                    remaining[1:], cost + edit_cost, script + op, lines + edit_lines
                )

    return min(generate_scripts(checked, 0, "", []))


def by_comparing_suffixes(checked: list[tuple]) -> Repair:
    """Find the optimal edit script at any length by dynamic programming, storing the full best suffix per state."""

    def relax_insertions(best: dict[str, Repair]) -> dict[str, Repair]:
        for state in 3 * list(ALLOWED_NEXT_ROLES):
            for role in (
                role for role in ROLES if role[0] in ALLOWED_NEXT_ROLES[state]
            ):
                cost, script, lines = best[role[0]]
                best[state] = min(
                    best[state], (cost + 2, "I" + script, [f"{role}:", *lines])
                )
        return best

    best = relax_insertions(
        {
            state: (0 if state in ("", "a") else 10**9, "", [])
            for state in ALLOWED_NEXT_ROLES
        }
    )
    for message in reversed(checked):
        candidates_by_state = defaultdict(list)
        for state, (edit_cost, op, edit_lines) in (
            (state, edit) for state in ALLOWED_NEXT_ROLES for edit in choices(*message)
        ):
            if not edit_lines or edit_lines[0][0] in ALLOWED_NEXT_ROLES[state]:
                cost, script, lines = best[edit_lines[0][0] if edit_lines else state]
                candidates_by_state[state].append(
                    (edit_cost + cost, op + script, edit_lines + lines)
                )
        best = relax_insertions(
            {
                state: min(candidates)
                for state, candidates in candidates_by_state.items()
            }
        )
    return best[""]


def expected_report(
    rows: Iterable[tuple], repair_fn=by_comparing_suffixes
) -> list[tuple]:
    """Build the expected repair report for (conv_id, turn, role, text) rows."""
    conversations, report = defaultdict(list), []
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    for conv_id, messages in conversations.items():
        checked, turns = with_faults([row[2:] for row in sorted(messages)]), {
            turn for has_turn, turn, *_ in messages if has_turn
        }
        missing_turns = max(turns) - min(turns) + 1 - len(turns) if turns else 0
        fault_counts = (
            sum(row[2] == fault for row in checked)
            for fault in ("blank", "duplicate", "truncated")
        )
        invalid_transitions = sum(
            a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(checked)
        )
        cost, script, lines = repair_fn(checked)
        digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
        report.append(
            (
                conv_id,
                missing_turns,
                *fault_counts,
                invalid_transitions,
                cost,
                script,
                digest,
            )
        )
    return report
