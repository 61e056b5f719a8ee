"""Format-preserving pseudonymization of PII, implemented in pure Spark SQL.

A keyed Feistel network maps each validated value to a valid value of the same format. The mapping
is deterministic and one-to-one, so pseudonyms are consistent across documents without a lookup
table or a shuffle.

Numbers are often adjacent to other numbers, and only validation can determine their boundaries.
Within each candidate span, every contiguous sequence of whole groups is therefore validated, and
the non-overlapping valid matches that cover the most text are replaced.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegauge.functions.logic import let
from ridegauge.llm.common.frames import temp_column_name
from ridegauge.llm.pii_formats import (
    EMAIL_FORMAT,
    MAX_NUMBER_LENGTH,
    MONTHS,
    NUMBER_FORMATS,
    PiiFormat,
    extract_matches,
)

FEISTEL_ROUNDS = 10

# A candidate span is a sequence of number or date components (groups) joined by short separators.
_GROUP_PATTERN = rf"[A-Za-z]*+\d[0-9A-Za-z]*+|(?:[A-Z]{{1,4}}+|{MONTHS.replace(' ', '|')})(?![A-Za-z])"
_CANDIDATE_SPAN_PATTERN = rf"(?<![0-9A-Za-z])[+(]?(?:{_GROUP_PATTERN})(?:[ ().,/+-]{{1,3}}+(?:{_GROUP_PATTERN}))*+"
_SHORTEST_NUMBER, _CONTEXT = 7, 2

_MATCHES_SCHEMA = "array<struct<start:int,end:int,kind:string,pseudonym:string>>"
_REWRITE_SCHEMA = "struct<text:string,kinds:array<string>>"

# Maps a PII format and a candidate value to a pseudonym, or to null if the value is invalid.
Replacer = Callable[[PiiFormat, Column], Column]


def feistel(
    numerals: Column, radices: Column, key: Column, inverse: bool = False
) -> Column:
    """Apply a keyed Feistel permutation to an array of numerals, keeping each within its radix.

    The two halves are the even and the odd positions. Each round shifts the numerals of one half
    by offsets derived with SHA-256 from the key and the other half, which makes it invertible.
    """

    def apply_rounds(radices: Column) -> Column:
        def apply_round(state: Column, round_number: Column) -> Column:
            def shift_half(seed: Column) -> Column:
                def shift_numeral(numeral: Column, i: Column) -> Column:
                    digest = F.sha2(F.concat_ws("|", seed, i), 256)
                    offset = F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")
                    shifted = F.pmod(
                        numeral - offset if inverse else numeral + offset, radices[i]
                    )
                    return F.when(i % 2 == round_number % 2, shifted).otherwise(numeral)

                return F.transform(state, shift_numeral)

            fixed_half = F.filter(state, lambda _, i: i % 2 != round_number % 2)
            inputs = F.array_join(radices, ","), F.array_join(fixed_half, ",")
            return let(
                F.sha2(F.concat_ws("|", key, round_number, *inputs), 256), shift_half
            )

        rounds = F.sequence(F.lit(1), F.lit(FEISTEL_ROUNDS))
        round_order = F.reverse(rounds) if inverse else rounds
        return F.aggregate(round_order, numerals.cast("array<long>"), apply_round)

    return let(radices, apply_rounds)


def pseudonymize(documents: DataFrame, key: str, restore: bool = False) -> DataFrame:
    """Replace PII in ``text`` with pseudonyms and list the kind of each value in ``pii_kinds``.

    Replaces card numbers that pass the Luhn check, IBANs with valid check digits, plausible US
    social security numbers, IPv4 addresses, phone numbers, valid dates from 1900 onward in one of
    ``DATE_LAYOUTS``, and the names in email addresses. Separators in a number are preserved and do
    not affect its pseudonym. Values that fail validation are left unchanged. For countries not in
    ``NATIONAL_DIGITS``, a phone number also consumes trailing digits that are not a valid value.

    With ``restore``, the same key maps pseudonyms back to the original values. Restored dates may
    gain or lose leading zeros, and adjacent pseudonyms may occasionally be parsed with different
    boundaries. The key appears in the query plan, so protect the event log like the key itself.

    Rows are processed independently, regardless of id or length. Null and empty texts are returned
    unchanged, with empty ``pii_kinds``.
    """
    if not key:
        raise ValueError("the key must not be empty")

    def replace_value(pii_format: PiiFormat, value: Column) -> Column:
        def cipher(numerals: Column, radices: Column, tweak: Column) -> Column:
            tweaked_key = F.concat(F.lit(f"{key}|{pii_format.kind}|"), tweak)
            return feistel(numerals, radices, tweaked_key, restore)

        return pii_format.pseudonym(value, cipher)

    def rewrite_email(value: Column) -> Column:
        return _build_rewrite_result(
            replace_value(EMAIL_FORMAT, value), F.lit([EMAIL_FORMAT.kind])
        )

    def rewrite_numbers(text: Column) -> Column:
        return _rewrite(
            text,
            _CANDIDATE_SPAN_PATTERN,
            lambda span: _numbers(span, replace_value),
            _build_rewrite_result,
        )

    text = F.col("text")
    result_col = temp_column_name()
    rewritten = _rewrite(
        text, EMAIL_FORMAT.before + EMAIL_FORMAT.pattern, rewrite_email, rewrite_numbers
    )
    result = F.when(text.rlike("[0-9@]"), rewritten).otherwise(
        _build_rewrite_result(text)
    )
    output_columns = {
        "text": F.col(result_col)["text"],
        "pii_kinds": F.col(result_col)["kinds"],
    }
    return (
        documents.withColumn(result_col, result)
        .withColumns(output_columns)
        .drop(result_col)
    )


def _build_rewrite_result(text: Column, kinds: Column | None = None) -> Column:
    return F.struct(text, F.array() if kinds is None else kinds).cast(_REWRITE_SCHEMA)


def _rewrite(
    text: Column, pattern: str, on_match: Callable, on_gap: Callable
) -> Column:
    """Apply ``on_match`` to each match and ``on_gap`` to the unmatched text, then concatenate."""

    def rewrite_pair(gap: Column, match: Column) -> Column:
        return F.array(on_gap(gap), F.when(match.isNotNull(), on_match(match)))

    segments = F.flatten(
        F.zip_with(F.split(text, pattern), extract_matches(text, pattern), rewrite_pair)
    )
    return let(
        F.filter(segments, lambda part: part.isNotNull()),
        lambda parts: _build_rewrite_result(
            F.array_join(parts["text"], ""), F.flatten(parts["kinds"])
        ),
    )


def _numbers(span: Column, replacer: Replacer) -> Column:
    """Rewrite the numbers in a span. Spans are ASCII, so a binary cast gives O(1) indexing."""

    def rewrite_span(span_bytes: Column) -> Column:
        def slice_span(start: Column, end: Column) -> Column:
            return span_bytes.substr(start + _CONTEXT + 1, end - start).cast("string")

        def replace_matches(matches: Column) -> Column:
            def previous_end(i: Column) -> Column:
                return F.coalesce(F.get(matches, i - 1)["end"], F.lit(0))

            parts = F.transform(
                matches,
                lambda match, i: F.concat(
                    slice_span(previous_end(i), match["start"]), match["pseudonym"]
                ),
            )
            suffix = slice_span(previous_end(F.size(matches)), F.length(span))
            return _build_rewrite_result(
                F.concat(F.array_join(parts, ""), suffix), matches["kind"]
            )

        starts = F.sequence(F.lit(0), F.length(span) - _SHORTEST_NUMBER)
        valid_matches = F.flatten(
            F.transform(
                starts,
                lambda start: _find_valid_matches_at(start, slice_span, replacer),
            )
        )
        return let(_select_max_coverage(valid_matches), replace_matches)

    padded = F.concat(F.lit(" " * _CONTEXT), span).cast("binary")
    has_min_length = F.length(span) >= _SHORTEST_NUMBER
    return F.when(has_min_length, let(padded, rewrite_span)).otherwise(
        _build_rewrite_result(span)
    )


def _find_valid_matches_at(
    start: Column, slice_span: Callable, replacer: Replacer
) -> Column:
    """Return all valid matches that begin at ``start`` and end on a group boundary."""

    def is_group_end(end: Column) -> Column:
        return slice_span(end - 1, end + 1).rlike(r"^[0-9A-Z](?:T|[^0-9A-Za-z]|$)")

    def match_candidate(end: Column) -> Column:
        # Spans never contain a newline, so one can mark the end of the candidate in its context.
        with_context = F.concat(
            slice_span(start - _CONTEXT, end),
            F.lit("\n"),
            slice_span(end, end + _CONTEXT),
        )

        def match_format(pii_format: PiiFormat) -> Column:
            pattern = rf"^.{{{_CONTEXT}}}{pii_format.before}(?:{pii_format.pattern})\n{pii_format.after}"
            pseudonym = let(
                slice_span(start, end), lambda value: replacer(pii_format, value)
            )
            matches = F.array(
                F.struct(start, end, F.lit(pii_format.kind), pseudonym)
            ).cast(_MATCHES_SCHEMA)
            return F.when(with_context.rlike(pattern), matches[0])

        return F.coalesce(*map(match_format, NUMBER_FORMATS))

    ends = F.filter(
        F.sequence(start + _SHORTEST_NUMBER, start + MAX_NUMBER_LENGTH), is_group_end
    )
    valid_matches = F.filter(
        F.transform(ends, match_candidate), lambda match: match["pseudonym"].isNotNull()
    )
    is_group_start = slice_span(start - 1, start + 1).rlike("^[^0-9A-Za-z][0-9A-Z+(]")
    return F.when(is_group_start, valid_matches).otherwise(
        F.array().cast(_MATCHES_SCHEMA)
    )


def _select_max_coverage(matches: Column) -> Column:
    """Select the non-overlapping matches that cover the most text.

    This is weighted interval scheduling, and ``matches`` must be sorted by start. Of the partial
    solutions that end before a match, all but the best can be pruned, which keeps the state small.
    """

    def build_solution(covered: Column, end: Column, selected: Column) -> Column:
        return F.struct(covered, end, selected).cast(
            f"struct<covered:int,end:int,finds:{_MATCHES_SCHEMA}>"
        )

    def update_solutions(solutions: Column, match: Column) -> Column:
        def branch_on_match(best: Column) -> Column:
            covered = best["covered"] + match["end"] - match["start"]
            selected = F.concat(best["finds"], F.array(match))
            return F.array(best, build_solution(covered, match["end"], selected))

        best = F.array_max(
            F.filter(solutions, lambda solution: solution["end"] <= match["start"])
        )
        overlapping = F.filter(
            solutions, lambda solution: solution["end"] > match["start"]
        )
        return F.concat(overlapping, let(best, branch_on_match))

    empty_solution = build_solution(F.lit(0), F.lit(0), F.array())
    return F.array_max(F.aggregate(matches, F.array(empty_solution), update_solutions))[
        "finds"
    ]
