"""Brute-force reference for periodic run detection that checks every period at every position."""

import hashlib

import numpy as np


def brute_force_runs(words: list, min_words: int = 12) -> list[tuple[int, int, int]]:
    """Return runs as ``(start, length, smallest period)``, sorted by start and period."""
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    periods = {}
    for period in range(1, len(words) // 2 + 1):
        is_match = word_ids[period:] == word_ids[:-period]
        starts, ends = (
            np.flatnonzero(np.diff(is_match, prepend=False, append=False))
            .reshape(-1, 2)
            .T
        )
        is_long_enough = ends + period - starts >= max(min_words, 2 * period)
        for start, end in zip(
            starts[is_long_enough].tolist(), ends[is_long_enough].tolist()
        ):
            periods.setdefault((start, end + period - start), period)
    return sorted(
        ((*span, period) for span, period in periods.items()), key=lambda run: run[::2]
    )


def collapse_runs(words: list, runs: list[tuple]) -> list:
    drop_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return [word for i, word in enumerate(words) if i not in drop_indices]


def reference_summary(words: list[bytes]) -> tuple:
    """Return the run count, longest run, its exponent, and run-list and collapsed-text digests."""
    runs = brute_force_runs(words)
    longest = max(runs, key=lambda run: run[1], default=None)
    serialized_runs = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    )
    return (
        len(runs),
        *((*longest, 1000 * longest[1] // longest[2]) if runs else (None,) * 4),
        hashlib.sha256(serialized_runs.encode()).hexdigest(),
        hashlib.sha256(b" ".join(collapse_runs(words, runs))).hexdigest(),
    )
