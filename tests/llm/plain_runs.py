"""Brute-force reference for periodic run detection that tries every period at every position."""

import hashlib
import re
from fractions import Fraction

import numpy as np


def split_words(text: str | None) -> list[str]:
    """Split `text` on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_runs(
    words: list[str], min_words: int = 24, min_repeats: float = 3
) -> list[tuple]:
    """Return (start, length, period) for each run, sorted by start and period."""
    word_ids = {word: i for i, word in enumerate(words)}
    symbols = np.array([word_ids[word] for word in words])
    periods = {}
    for period in range(1, int(len(words) / min_repeats) + 1):
        matches = np.concatenate(
            [[False], symbols[period:] == symbols[:-period], [False]]
        )
        starts, stops = np.flatnonzero(np.diff(matches)).reshape(-1, 2).T
        lengths = stops - starts + period
        is_long_enough = lengths >= max(min_words, min_repeats * period)
        for span in zip(
            starts[is_long_enough].tolist(), lengths[is_long_enough].tolist()
        ):
            periods.setdefault(span, period)
    return sorted(
        ((*span, period) for span, period in periods.items()), key=lambda run: run[::2]
    )


def reference_collapse_runs(words: list[str], runs: list[tuple]) -> str:
    """Return the text with each run's words after its first period removed."""
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return " ".join(word for i, word in enumerate(words) if i not in dropped)


def reference_report(doc_id: int | None, words: list[str]) -> tuple:
    """Return the expected periodic-run report row for one document."""
    runs = reference_runs(words)
    top_run = max(runs, key=lambda run: Fraction(*run[1:]), default=None)
    top_run_stats = (
        (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else (None,) * 4
    )
    texts = (
        "".join("%d,%d,%d\n" % run for run in runs),
        reference_collapse_runs(words, runs),
    )
    return (
        doc_id,
        len(runs),
        *top_run_stats,
        *(hashlib.sha256(x.encode()).hexdigest() for x in texts),
    )
