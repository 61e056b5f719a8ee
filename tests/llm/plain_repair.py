"""Pure-Python reference for conversation repair: pruned or exhaustive search over audit strings."""

import hashlib
import heapq
import re
from itertools import pairwise

SPACES = " \t\n\v\f\r"
FINISHED = re.compile("(s?(ua)+)?")
BEGUN = re.compile("s?(ua)*u?")


def find_turn_errors(turns: list[tuple[str, str]]) -> list[str | None]:
    def detect_error(index: int, text: str) -> str | None:
        if not text.strip(SPACES):
            return "blank"
        if turns[index] in turns[:index]:
            return "duplicate"
        return None if text.strip(SPACES)[-1] in ".!?" else "truncated"

    return [detect_error(index, text) for index, (_, text) in enumerate(turns)]


def find_min_cost_repair(
    turns: list[tuple[str, str]], exhaustive: bool = False
) -> tuple:
    """Search edit sequences in ``(cost, audit)`` order until one yields a complete conversation.

    Unless ``exhaustive``, prune a sequence if a better one reached the same position and last role.
    """
    errors = find_turn_errors(turns)
    queue = [(0, "", 0, ())]
    visited = set()
    while True:
        cost, audit, index, result = heapq.heappop(queue)
        role_codes = "".join(role[:1] or "?" for role, _ in result)
        if not BEGUN.fullmatch(role_codes) or (index, role_codes[-1:]) in visited:
            continue
        if index == len(turns) and FINISHED.fullmatch(role_codes):
            return cost, audit, list(result)
        if not exhaustive:
            visited.add((index, role_codes[-1:]))
        edits = [(3, "I", 0, [(role, "")]) for role in ("user", "assistant")]
        if index < len(turns):
            edits.append((4, "D", 1, []))
            if errors[index] in (None, "truncated"):
                penalty, text = 3 * (errors[index] == "truncated"), turns[index][1]
                edits.append((penalty, "K", 1, [turns[index]]))
                edits += [
                    (3 + penalty, "R", 1, [(role, text)])
                    for role in ("user", "assistant")
                ]
        for edit_cost, op, consumed, added in edits:
            heapq.heappush(
                queue,
                (cost + edit_cost, audit + op, index + consumed, (*result, *added)),
            )


def reference_summary(rows: list[tuple], exhaustive: bool = False) -> tuple:
    """Return error counts, cost, audit and digest for a conversation's (turn, role, text) rows."""
    rows = [(turn, role or "", text or "") for turn, role, text in rows]
    rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    turns = [row[1:] for row in rows]
    turn_numbers = {row[0] for row in rows} - {None}
    cost, audit, repaired = find_min_cost_repair(turns, exhaustive)
    transcript = "\n".join(f"{role}:{text}" for role, text in repaired)
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(find_turn_errors(turns).count, ("blank", "duplicate", "truncated")),
        sum(
            a[:1] + b[:1] not in ("su", "ua", "au")
            for (a, _), (b, _) in pairwise(turns)
        ),
        cost,
        audit,
        hashlib.sha256(transcript.encode()).hexdigest(),
    )
