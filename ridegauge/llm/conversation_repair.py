"""Minimum-cost repair of chat logs into an optional system turn and user/assistant pairs.

Each conversation is shuffled once and repaired in a single pass, unless it exceeds the row limit.
Longer conversations are split into parts. Each part is summarized by its minimum cost between every
pair of dialogue states, the same search over those summaries selects the boundary states, and the
parts are then repaired in parallel. The result does not depend on the split points.
"""

import hashlib
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import chain, pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegauge.llm.audit_trails import Transition, find_min_cost_trails
from ridegauge.llm.common import tasks
from ridegauge.llm.common.words import WHITE_SPACE
from ridegauge.operators.joins import LookupTable, join_groups
from ridegauge.runtime import SessionLimit, checkpoint

ROWS_PER_PART = SessionLimit("spark.ridegauge.llm.rowsPerPart", 10_000)

FAULTS = BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
COUNT_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")
DELETE, INSERT, KEEP, REROLE = b"DIKR"

# Dialogue states. CLOSED is terminal and reachable only from states where a dialogue may end.
OPENING, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT, CLOSED = range(5)
_TRANSITIONS = {
    (OPENING, "s"): AFTER_SYSTEM,
    (OPENING, "u"): AFTER_USER,
    (AFTER_SYSTEM, "u"): AFTER_USER,
    (AFTER_USER, "a"): AFTER_ASSISTANT,
    (AFTER_ASSISTANT, "u"): AFTER_USER,
}
# Role given to an inserted or reassigned turn, indexed by state.
_EXPECTED_ROLES = ("user", "user", "assistant", "user")
_VALID_ROLE_PAIRS = {("s", "u"), ("u", "a"), ("a", "u")}
_SPACES = WHITE_SPACE.decode()
_SENTENCE_ENDS = ".!?"

# Short conversations have few distinct role/fault patterns, so each task caches their results.
_SHORT, _REMEMBERED = 16, 4096

_PART = ("conv_id", "part")
_ORDER = ("turn", "role", "text")
_AUDIT_SCHEMA = "".join(f"{name} long, " for name in COUNT_COLUMNS) + "audit string"
_REPAIR_SCHEMA = f"{_AUDIT_SCHEMA}, turns array<struct<role:string,text:string>>"
_PART_SUMMARY_SCHEMA = "moves array<array<long>>, turn long, role string"
_PART_BOUNDARY_SCHEMA = (
    "part long, entry int, exit int, last_turn long, last_role string"
)


class _TurnRow(NamedTuple):
    """A turn, plus a cross-part duplicate flag and boundary metadata for split conversations."""

    turn: int | None
    role: str
    text: str
    is_repeat: bool | None = False
    entry: int = OPENING
    exit: int = CLOSED
    last_turn: int | None = None
    last_role: str | None = None


@dataclass(frozen=True)
class EditCosts:
    """Edit costs and the penalty for retaining a truncated turn. Keeping other turns is free."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self):
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError(
                "every edit must cost something, and no price may be negative"
            )

    def steps(
        self, pattern: Sequence[tuple], closing: bool
    ) -> Iterator[list[Transition]]:
        """Yield the candidate transitions for each ``(role initial, fault)`` pair in ``pattern``.

        If ``closing`` is true, also yield the transitions that end the dialogue. Two consecutive
        insertions return to the same expected role, so they are only useful at the end.
        """
        expected_moves = [
            (state, _TRANSITIONS[state, role[0]])
            for state, role in enumerate(_EXPECTED_ROLES)
        ]
        inserts = [(state, state, 0, None) for state, _ in expected_moves]
        inserts += [(*move, self.insert, INSERT) for move in expected_moves]
        for initial, fault in pattern:
            moves, penalty = [], self.truncated * (fault == TRUNCATED)
            if fault in (None, TRUNCATED):
                moves += [
                    (src, dst, penalty, KEEP)
                    for (src, role), dst in _TRANSITIONS.items()
                    if role == initial
                ]
                moves += [
                    (*move, self.rerole + penalty, REROLE) for move in expected_moves
                ]
            yield inserts
            yield moves + [
                (state, state, self.delete, DELETE) for state, _ in expected_moves
            ]
        if closing:
            yield from (inserts, inserts)
            yield [(state, CLOSED, 0, None) for state in (OPENING, AFTER_ASSISTANT)]


def repair_conversations(
    turns_df: DataFrame, costs: EditCosts = EditCosts()
) -> DataFrame:
    """Repair rows of ``conv_id``, ``turn``, ``role`` and ``text``. Other columns are ignored.

    Returns one row per ``conv_id`` and ``part`` with the repaired ``turns``. A conversation of up
    to ``spark.ridegauge.llm.rowsPerPart`` rows is a single part, which a task holds in memory.
    For longer conversations, order by ``part`` to reassemble them and sum the per-part counts.

    Only the first matching fault is counted per row: ``blank``, ``duplicate`` (same role and text
    as an earlier row) or ``truncated`` (no trailing ``.``, ``!`` or ``?``). ``gaps`` counts missing
    turn numbers and ``illegal`` counts invalid role transitions between adjacent rows. Roles are
    matched by their first letter.

    ``audit`` has one letter per edit: Keep, Rerole, Delete, or Insert an empty turn. Blank and
    duplicate rows are always deleted. Ties on ``cost`` go to the first audit in ASCII order.

    Rows are sorted by turn (nulls first), then role, then text. A null role or text is treated as
    empty, and a null ``conv_id`` forms its own group. Empty input produces empty output.
    """
    filled_cols = (
        F.coalesce(F.col(name), F.lit("")).alias(name) for name in ("role", "text")
    )
    df = turns_df.select("conv_id", F.col("turn").cast("long"), *filled_cols).toDF(
        "conv_id", *_ORDER
    )
    max_rows = ROWS_PER_PART.value(df.sparkSession)
    oversized_lookup = LookupTable(
        df.groupBy("conv_id").count().filter(F.col("count") > max_rows)
    )

    def repair_parts(parts_df: DataFrame) -> DataFrame:
        return tasks.map_groups(
            parts_df, _PART, _ORDER, partial(_make_repairer, costs), _REPAIR_SCHEMA
        )

    default_part = F.lit(0).cast("long")
    if not oversized_lookup.size_in_bytes:
        return repair_parts(df.withColumn("part", default_part))
    joined_df = oversized_lookup.attach_to(df, ["conv_id"])
    is_long = F.col("count").isNotNull()
    short_df, long_df = (
        joined_df.filter(condition).drop("count") for condition in (~is_long, is_long)
    )
    split_df = _with_boundary_states(
        _flag_duplicates(_split_into_parts(long_df, max_rows)), costs
    )
    return repair_parts(short_df.withColumn("part", default_part)).unionByName(
        repair_parts(split_df)
    )


def summarize_repairs(
    parts_df: DataFrame, expected_df: DataFrame | None = None
) -> DataFrame:
    """Return one row per conversation with its counts, full ``audit`` and ``repaired_sha256``.

    The digest covers the repaired ``role:text`` lines. It must be computed sequentially, so all
    parts of a conversation stream through one task. Any ``conv_id`` in ``expected_df`` that has no
    parts gets a row with zero counts, an empty audit and the digest of the empty string.
    """
    lines = F.transform(
        "turns", lambda turn: F.concat(turn["role"], F.lit(":"), turn["text"])
    )
    transcript = F.array_join(lines, "\n").cast("binary").alias("transcript")
    df = parts_df.select("conv_id", "part", "audit", transcript, *COUNT_COLUMNS)
    if expected_df is not None:
        df = df.unionByName(
            expected_df.select("conv_id").distinct(), allowMissingColumns=True
        )

    def summarize(parts: Iterator[tuple]) -> list[tuple]:
        totals, audits, digest, separator = (
            [0] * len(COUNT_COLUMNS),
            [],
            hashlib.sha256(),
            b"",
        )
        for _, audit, transcript, *counts in parts:
            totals = [total + (count or 0) for total, count in zip(totals, counts)]
            audits.append(audit or "")
            if transcript:
                digest.update(separator + transcript)
                separator = b"\n"
        return [(*totals, "".join(audits), digest.hexdigest())]

    fields = f"{_AUDIT_SCHEMA}, repaired_sha256 string"
    return tasks.map_groups(df, ["conv_id"], ["part"], lambda: summarize, fields)


def _role_fault_pattern(rows: Sequence[_TurnRow]) -> tuple[tuple[str, str | None], ...]:
    """Return each row's role initial and first fault, the only row data the search needs."""
    pattern, seen = [], set()
    for row in rows:
        if not (last_char := row.text.rstrip(_SPACES)[-1:]):
            fault = BLANK
        elif row.is_repeat or (row.role, row.text) in seen:
            fault = DUPLICATE
        else:
            fault = None if last_char in _SENTENCE_ENDS else TRUNCATED
        seen.add((row.role, row.text))
        pattern.append((row.role[:1], fault))
    return tuple(pattern)


def _make_repairer(costs: EditCosts) -> Callable[[Iterator[tuple]], list[tuple]]:
    def search(pattern: tuple, entry_state: int, exit_state: int) -> tuple[int, bytes]:
        cost, trail = find_min_cost_trails(
            entry_state, costs.steps(pattern, exit_state == CLOSED)
        )[exit_state]
        return cost, bytes(trail.edits())

    cached_search = lru_cache(_REMEMBERED)(search)

    def repair_part(part: Iterator[tuple]) -> list[tuple]:
        rows = [_TurnRow(*values) for values in part]
        first = rows[0]
        pattern = _role_fault_pattern(rows)
        cost, audit = (cached_search if len(rows) <= _SHORT else search)(
            pattern, first.entry, first.exit
        )

        turn_numbers = {first.last_turn, *(row.turn for row in rows)} - {None}
        gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        initials = [] if first.last_role is None else [first.last_role[:1]]
        initials += [initial for initial, _ in pattern]
        num_illegal = sum(pair not in _VALID_ROLE_PAIRS for pair in pairwise(initials))
        fault_counts = Counter(fault for _, fault in pattern)
        counts = gaps, *(fault_counts[fault] for fault in FAULTS), num_illegal, cost
        return [(*counts, audit.decode(), list(_apply_edits(rows, audit, first.entry)))]

    return repair_part


def _apply_edits(
    rows: Sequence[_TurnRow], audit: bytes, state: int
) -> Iterator[tuple[str, str]]:
    row_iter = iter(rows)
    for edit in audit:
        row = None if edit == INSERT else next(row_iter)
        if edit != DELETE:
            role = row.role if edit == KEEP else _EXPECTED_ROLES[state]
            state = _TRANSITIONS[state, role[0]]
            yield role, row.text if row else ""


def _split_into_parts(df: DataFrame, max_rows: int) -> DataFrame:
    """Assign consecutive rows to parts of at most ``max_rows``, even with ties or duplicates."""
    salted_df = df.withColumn("origin", F.spark_partition_id())
    sorted_df = salted_df.orderBy("conv_id", *_ORDER, "origin").drop("origin")
    part_id = F.expr(f"monotonically_increasing_id() div {max_rows}")
    return checkpoint(sorted_df.withColumn("part", part_id))


def _flag_duplicates(df: DataFrame) -> DataFrame:
    """Add ``is_repeat``, which is true where an earlier part has the same role and text."""
    content_hash = F.unhex(F.sha2(F.concat(F.sha2("role", 256), "text"), 256))
    hashed_df = df.withColumn("content", content_hash)
    keys = ["conv_id", "content", "part"]
    occurrences_df = hashed_df.select(keys).distinct()
    first_parts_df = occurrences_df.groupBy(keys[:2]).agg(F.min("part").alias("first"))
    duplicates_df = join_groups(occurrences_df, first_parts_df, keys[:2]).filter(
        "part > first"
    )
    duplicates_df = duplicates_df.select(*keys, F.lit(True).alias("is_repeat"))
    return checkpoint(
        join_groups(hashed_df, duplicates_df, keys, "left").drop("content")
    )


def _with_boundary_states(df: DataFrame, costs: EditCosts) -> DataFrame:
    """Add each part's optimal entry and exit states, and the preceding row's turn and role.

    For a given entry state, all of a part's audits end with the edit for its last row, so none is a
    prefix of another. The search across parts can therefore use their lexicographic ranks instead.
    """

    def summarize_part(part: Iterator[tuple]) -> list[tuple]:
        rows = [_TurnRow(*values) for values in part]
        pattern, moves = _role_fault_pattern(rows), []
        for src in range(CLOSED):
            trails = find_min_cost_trails(src, costs.steps(pattern, closing=False))
            ranked_states = sorted(trails, key=lambda dst: trails[dst][1])
            moves += [
                (src, dst, trails[dst][0], rank)
                for rank, dst in enumerate(ranked_states)
            ]
        return [(moves, rows[-1].turn, rows[-1].role)]

    def resolve_boundaries(summaries: Iterator[tuple]) -> Iterator[tuple]:
        part_ids, steps, *last_row_cols = zip(*summaries)
        _, trail = find_min_cost_trails(
            OPENING, chain(steps, costs.steps((), closing=True))
        )[CLOSED]
        entry_state, prev_rows = OPENING, [(None, None), *zip(*last_row_cols)]
        for part_id, moves, rank, prev_row in zip(
            part_ids, steps, trail.edits(), prev_rows
        ):
            (exit_state,) = (
                dst for src, dst, _, edit in moves if (src, edit) == (entry_state, rank)
            )
            yield part_id, entry_state, (
                CLOSED if part_id == part_ids[-1] else exit_state
            ), *prev_row
            entry_state = exit_state

    summaries_df = tasks.map_groups(
        df, _PART, _ORDER, lambda: summarize_part, _PART_SUMMARY_SCHEMA
    )
    boundaries_df = tasks.map_groups(
        summaries_df,
        ["conv_id"],
        ["part"],
        lambda: resolve_boundaries,
        _PART_BOUNDARY_SCHEMA,
    )
    return join_groups(df, boundaries_df, _PART)
