"""Detect and collapse periodic runs: consecutive repetitions of a word sequence in a text.

A run is a span with smallest period q that cannot be extended by an adjacent word. Dropping its
last q words gives the same sequence as dropping its first q, and these two occurrences cannot be
extended on either side, so they form a maximal pair at distance q. Maximal pairs with enough
overlap therefore give the runs with their exact boundaries, and no extension step is needed.

Runs never cross document boundaries, so the search is partition-local and needs no shuffle.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwing.llm.arrays import (
    filter_list_values,
    get_list_lengths,
    build_list_array,
    lengths_to_offsets,
    split_on_whitespace,
)
from driftwing.llm.corpus import annotate, repartition_if_small
from driftwing.llm.maximal_pairs import find_maximal_pairs
from driftwing.operators.columns import derive

_FIELDS = ("start", "length", "period")
_RUN_TYPE = f"STRUCT<{', '.join(f'{name}: BIGINT' for name in _FIELDS)}>"
_STRONGEST_RUN_EXPR = """aggregate(runs, get(runs, 0),
    (best, run) -> if(run.length * best.period > best.length * run.period, run, best))"""


@dataclass(frozen=True)
class RunSettings:
    """Detection thresholds: a run must span at least `min_words` words and `min_repeats` periods."""

    min_words: int = 24
    min_repeats: float = 3

    def __post_init__(self) -> None:
        if self.min_repeats < 2:
            raise ValueError(
                f"A run holds its period twice or more, not {self.min_repeats} times"
            )


def _encode_symbols(words: pa.ListArray) -> np.ndarray:
    """Encode words as integer ids, with a sentinel after each text. No two texts share an id."""
    encoded = pc.dictionary_encode(words.flatten())
    n_words = get_list_lengths(words)
    sentinels = np.arange(len(words)) * (len(encoded.dictionary) + 1)
    word_ids = np.repeat(sentinels + 1, n_words) + encoded.indices.to_numpy()
    return np.insert(word_ids, lengths_to_offsets(n_words)[1:], sentinels)


def _detect_runs(symbols: np.ndarray, settings: RunSettings) -> np.ndarray:
    """Return the start, length and period of every run, sorted by start and then by period."""
    min_repeats = Fraction(str(settings.min_repeats))
    numerator, denominator = (min_repeats - 1).as_integer_ratio()
    min_length = max(math.ceil(settings.min_words * (min_repeats - 1) / min_repeats), 1)
    pairs = find_maximal_pairs(
        symbols, min_length, lambda length: length * denominator // numerator
    )
    periods: dict[tuple[int, int], int] = {}
    for start, distance, length in pairs:
        # Multiples of a period produce pairs over the same span, so keep the smallest distance.
        span = (start, length + distance)
        periods[span] = min(distance, periods.get(span, distance))
    runs = np.array(
        [(*span, period) for span, period in periods.items()], np.int64
    ).reshape(-1, 3)
    runs = runs[runs[:, 1] >= settings.min_words]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))].T


def compute_run_columns(
    texts: pa.Array, settings: RunSettings = RunSettings()
) -> dict[str, pa.Array]:
    """Compute the `n_words`, `runs` and `collapsed` columns of `find_runs` for a batch of texts."""
    words = split_on_whitespace(texts)
    n_words = get_list_lengths(words)
    starts, lengths, periods = _detect_runs(_encode_symbols(words), settings)
    text_offsets = lengths_to_offsets(n_words + 1)
    rows = np.searchsorted(text_offsets, starts, side="right") - 1
    runs = pa.StructArray.from_arrays(
        [starts - text_offsets[rows], lengths, periods], _FIELDS
    )

    coverage_deltas = np.zeros(n_words.sum() + 1, np.int32)
    np.add.at(coverage_deltas, starts - rows + periods, 1)
    np.add.at(coverage_deltas, starts - rows + lengths, -1)
    retained_words = filter_list_values(
        words, pa.array(np.cumsum(coverage_deltas[:-1]) == 0)
    )
    return {
        "n_words": pa.array(n_words, pa.int64()),
        "runs": build_list_array(runs, np.bincount(rows, minlength=len(texts))),
        "collapsed": pc.binary_join(retained_words, " "),
    }


def find_runs(docs: DataFrame, settings: RunSettings = RunSettings()) -> DataFrame:
    """Detect periodic runs and add the `n_words`, `runs`, `strongest` and `collapsed` columns.

    Words are split on ASCII whitespace, compared exactly, and indexed from 0. Each run has a
    `start`, a `length` and a `period`. Runs are sorted by start and then by period, and may nest or
    overlap. `strongest` is the first run with the highest length-to-period ratio, or null if there
    are none. `collapsed` drops every word that falls after the first period of any run, and joins
    the rest with single spaces.

    A null or empty text has no runs and collapses to an empty string. Long texts are searched in
    full, using memory linear in the word count. Results depend only on each row's text, even for
    duplicate rows. An empty input returns no rows. Existing columns with these names are replaced.
    """
    schema = f"n_words BIGINT, runs ARRAY<{_RUN_TYPE}>, collapsed STRING"
    annotated = annotate(
        repartition_if_small(docs),
        lambda: lambda texts: compute_run_columns(texts, settings),
        schema,
    )
    return derive(annotated, strongest=_STRONGEST_RUN_EXPR)


def collapse_runs(docs: DataFrame, settings: RunSettings = RunSettings()) -> DataFrame:
    """Replace each text that contains a run with its collapsed form, keeping all rows and columns."""
    annotated = find_runs(docs.selectExpr("text", "struct(*) AS row"), settings)
    text = F.expr("if(size(runs) > 0, collapsed, text)")
    return derive(annotated, row=F.col("row").withField("text", text)).select("row.*")
