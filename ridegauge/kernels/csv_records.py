"""Assemble the lines of a CSV file chunk into records and parse them into fields.

A line break ends a record unless it is inside a quoted field. Quote parity is not enough to track
that state, because a quote inside an unquoted field is a literal character. Each line is instead
matched against the CSV grammar, once for each possible starting state.
"""

import io
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv

_QUOTED = r'(?:[^"]|"")*'
_REST_OF_FIELD = r'(?:[^",][^,]*)?,'
_OPENS_QUOTE = rf'(?:(?:"{_QUOTED}")?{_REST_OF_FIELD})*"{_QUOTED}'
_STAYS_IN_QUOTE = rf'{_QUOTED}(?:"{_REST_OF_FIELD}{_OPENS_QUOTE})?'
_FIELD = rf'(?:"{_QUOTED}")?(?:[^",\r][^,\r]*)?'


def iter_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple, Iterator[pa.Array]]]:
    """Group consecutive rows by ``file`` and ``chunk``, yielding each key and its lines."""

    def iter_batch_slices() -> Iterator[tuple]:
        for batch in batches:
            keys = np.column_stack([batch["file"], batch["chunk"]])
            starts = np.flatnonzero(np.diff(keys, axis=0, prepend=-1).any(axis=1))
            for start, end in pairwise([*starts, len(batch)]):
                yield tuple(keys[start].tolist()), batch["line"][start:end].cast(
                    pa.binary()
                )

    for key, group in groupby(iter_batch_slices(), itemgetter(0)):
        yield key, map(itemgetter(1), group)


def in_quotes_after(lines: pa.Array, in_quotes: bool) -> np.ndarray:
    """Return whether each line ends inside a quoted field. ``in_quotes`` is the initial state."""
    opens, stays_open = (
        pc.match_substring_regex(lines, rf"\A{pattern}\z").to_numpy(
            zero_copy_only=False
        )
        for pattern in (_OPENS_QUOTE, _STAYS_IN_QUOTE)
    )
    # Each line preserves, toggles or resets the state. Count the toggles since the last reset.
    toggles = np.cumsum(np.append(in_quotes, opens))
    toggles_before_reset = np.maximum.accumulate(
        np.where(opens == stays_open, toggles[:-1], 0)
    )
    return (toggles[1:] - toggles_before_reset) % 2 == 1


def assemble_records(
    batches: Iterable[pa.Array], in_quotes: bool
) -> Iterator[tuple[str, pa.Array]]:
    """Join a chunk's lines into ``whole`` records and optional ``head`` and ``tail`` fragments.

    The head continues a record from an earlier chunk; the tail starts one that ends in a later one.
    """
    pending, in_head = [], in_quotes
    for lines in batches:
        quote_states = in_quotes_after(lines, in_quotes)
        record_ends = np.flatnonzero(~quote_states) + 1
        in_quotes = quote_states[-1]
        if len(record_ends):
            records = _joined([*pending, lines], record_ends + sum(map(len, pending)))
            if in_head:
                yield "head", records[:1]
            yield "whole", records[int(in_head) :]
            pending = []
            in_head = False
            lines = lines[record_ends[-1] :]
        pending.append(lines)
    if in_quotes:
        yield "head" if in_head else "tail", _joined(pending, [sum(map(len, pending))])


def parse_fields(records: pa.Array, columns: list[str]) -> pa.Table:
    """Parse records into binary columns, skipping blank lines. Unquoted empty fields are null."""
    csv_bytes = b"\n".join(
        [b"", *_drop_blank_records(records).to_numpy(zero_copy_only=False), b""]
    )
    return csv.read_csv(
        io.BytesIO(csv_bytes),
        csv.ReadOptions(
            column_names=columns, use_threads=False, block_size=len(csv_bytes)
        ),
        csv.ParseOptions(newlines_in_values=True),
        csv.ConvertOptions(
            column_types=dict.fromkeys(columns, pa.binary()),
            null_values=[""],
            strings_can_be_null=True,
            quoted_strings_can_be_null=False,
        ),
    )


def parse_fields_permissive(records: pa.Array, columns: list[str]) -> pa.Table:
    """Parse like :func:`parse_fields`, adding the raw ``_record`` and a ``_fits`` validity flag.

    A valid record has one field per column, with carriage returns only inside quotes or at the
    end. Malformed records get null fields.
    """
    records = _drop_blank_records(records)
    record_pattern = rf"\A{_FIELD}(?:,{_FIELD}){{{len(columns) - 1}}}\r?\z"
    valid = pc.match_substring_regex(records, record_pattern).to_numpy(
        zero_copy_only=False
    )
    fields = parse_fields(records.filter(valid), columns).take(
        pa.array(valid.cumsum() - 1, mask=~valid)
    )
    return fields.append_column("_record", records).append_column(
        "_fits", pa.array(valid)
    )


def _drop_blank_records(records: pa.Array) -> pa.Array:
    return records.filter(pc.invert(pc.match_substring_regex(records, r"\A\s*\z")))


def _joined(batches: list[pa.Array], record_ends) -> pa.Array:
    offsets = pa.array(np.append(0, record_ends), pa.int32())
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, pa.concat_arrays(batches)), b"\n"
    )
