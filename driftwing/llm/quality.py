"""Quality filters based on per-language distributions of character classes and common words.

Each text's character class and common word histograms are compared with language profiles by
Jensen-Shannon distance. Menus, all-caps text, symbol noise and keyword lists are far from every
profile. Basic word count and repetition thresholds are also applied.
"""

import sys
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftwing.llm.arrays import extract_normalized_words
from driftwing.llm.corpus import (
    MIB,
    Annotator,
    annotate,
    repartition_if_small,
    iter_text_blocks,
    sanitize_text,
)
from driftwing.operators.columns import summarise
from driftwing.workspace import materialize, scratch_scope

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5
CLASSES = (
    "letter",
    "capital",
    "digit",
    "space",
    "stop",
    "punctuation",
    "symbol",
    "other",
)
# Keyed by Unicode category, falling back to its first letter. Full stops and commas form their own class.
_CATEGORIES = {
    "Lu": "capital",
    "L": "letter",
    "M": "letter",
    "N": "digit",
    "Z": "space",
    "P": "punctuation",
    "S": "symbol",
}
_CLASS_OVERRIDES = {"space": "\t\n\v\f\r", "stop": ".,。，、،।", "symbol": SYMBOLS}
_SHARE_STEPS = 1000
_BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityThresholds:
    """Rejection thresholds. Each guard is a minimum sample size; smaller histograms are too noisy."""

    min_words: int = 10
    max_repeat_percent: int = 20
    char_distance: float = 0.18
    word_distance: float = 0.22
    char_guard: int = 40
    word_guard: int = 25


class LanguageProfile(NamedTuple):
    """A language's character class and common word distributions. The last word bin is all others."""

    lang: str
    class_shares: np.ndarray
    words: list[str]
    word_shares: np.ndarray


@cache
def _build_class_table() -> np.ndarray:
    """Build a lookup table from each code point to its index in `CLASSES`."""
    categories = list(map(unicodedata.category, map(chr, range(sys.maxunicode + 1))))
    class_indices = {
        category: CLASSES.index(
            _CATEGORIES.get(category) or _CATEGORIES.get(category[0], "other")
        )
        for category in set(categories)
    }
    class_table = np.fromiter(map(class_indices.get, categories), np.uint8)
    for name, characters in _CLASS_OVERRIDES.items():
        class_table[list(map(ord, characters))] = CLASSES.index(name)
    return class_table


def _count_char_classes(texts: list[str], class_table: np.ndarray) -> np.ndarray:
    encoded_texts = (np.frombuffer(text.encode("utf-32-le"), "<u4") for text in texts)
    counts = [
        np.bincount(class_table.take(code_points), minlength=len(CLASSES))
        for code_points in encoded_texts
    ]
    return np.array(counts, np.int64).reshape(-1, len(CLASSES))


def _compute_base_counts(text: str) -> tuple[int, ...]:
    encoded = text.encode()
    words = encoded.split()
    n_spaces = len(encoded) - len(encoded.translate(None, b" \t\n\v\f\r"))
    n_symbols = len(encoded) - len(encoded.translate(None, SYMBOLS.encode()))
    lines = [line for line in encoded.split(b"\n") if line.strip()]
    ngrams = list(zip(*(words[offset:] for offset in range(REPEAT_WINDOW))))
    ngram_counts, n_repeat_words = Counter(ngrams), 0
    if len(ngram_counts) < len(ngrams):
        is_repeated = np.fromiter(map(ngram_counts.get, ngrams), np.int64) > 1
        n_repeat_words = np.count_nonzero(
            np.convolve(is_repeated, np.ones(REPEAT_WINDOW))
        )
    return (
        len(words),
        len(text) - n_spaces,
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
    )


def jensen_shannon(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return each row's Jensen-Shannon distance (0 to 1) from `reference`, or 0 for an empty row."""

    def entropy(p: np.ndarray) -> np.ndarray:
        return -(p * np.log2(np.where(p > 0, p, 1))).sum(axis=-1)

    totals = counts.sum(axis=1, keepdims=True)
    observed = np.where(totals > 0, counts / np.maximum(totals, 1), reference)
    divergence = (
        entropy((observed + reference) / 2)
        - (entropy(observed) + entropy(reference)) / 2
    )
    return np.sqrt(np.maximum(divergence, 0))


def _exceeds_distance_limit(
    distance: np.ndarray, counts: np.ndarray, limit: float, min_samples: int
) -> np.ndarray:
    """Flag distances above `limit`, allowing twice the divergence expected from sampling noise."""
    totals = counts.sum(axis=1)
    expected_divergence = (counts.shape[1] - 1) / (
        8 * np.log(2) * np.maximum(totals, 1)
    )
    return (totals >= min_samples) & (distance**2 > limit**2 + 2 * expected_divergence)


def _count_profile_features(
    texts: pa.Array, class_table: np.ndarray
) -> Iterator[tuple[str, pa.Array, np.ndarray]]:
    """Yield per-word counts, the total word count, and a histogram of each class's share per text."""
    words = extract_normalized_words(texts)
    class_counts = _count_char_classes(texts.to_pylist(), class_table)
    yield "word", words.vocabulary, np.bincount(words.slot)
    yield "total", pa.array(["words"]), np.array([len(words.slot)])
    class_counts = class_counts[np.unique(words.row)]
    for name, bins in zip(
        CLASSES, np.ceil(_SHARE_STEPS * class_counts.T / class_counts.sum(axis=1))
    ):
        bins, n_texts = np.unique(bins.astype(int), return_counts=True)
        yield name, pa.array(bins).cast(pa.string()), n_texts


def _build_language_profile(
    lang: str, stats: dict[str, dict[str, float]]
) -> LanguageProfile:
    class_medians = np.array([stats["class"][name] for name in CLASSES])
    total = stats["total"]["words"]
    word_counts = stats["word"].values()
    word_shares = np.array([*word_counts, total - sum(word_counts)]) / total
    return LanguageProfile(
        lang, class_medians / class_medians.sum(), list(stats["word"]), word_shares
    )


def fit_language_profiles(
    docs: DataFrame, n_common_words: int = 16, max_languages: int = 1000
) -> list[LanguageProfile]:
    """Fit a profile for each `lang` on all of its documents that contain at least one word.

    Character classes use the median share, because symbol-heavy junk would skew pooled counts. Word
    frequency ties are broken alphabetically. Rows with a null `lang` are ignored. To bound the
    result size, raises ValueError if there are more than `max_languages` languages.
    """
    broadcast_table = docs.sparkSession.sparkContext.broadcast(_build_class_table())

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, 8 * MIB):
            for lang in pc.unique(block["lang"]):
                texts = (
                    block["text"].filter(pc.equal(block["lang"], lang)).combine_chunks()
                )
                for kind, items, n in _count_profile_features(
                    texts, broadcast_table.value
                ):
                    columns = [
                        pa.repeat(lang, len(n)),
                        pa.repeat(kind, len(n)),
                        items,
                        n,
                    ]
                    yield pa.record_batch(columns, ["lang", "kind", "item", "n"])

    labelled_docs = repartition_if_small(
        docs.select("lang", sanitize_text()).where("lang IS NOT NULL")
    )
    counts = labelled_docs.mapInArrow(
        count_partition, "lang STRING, kind STRING, item STRING, n BIGINT"
    )
    with scratch_scope(docs.sparkSession):
        counts = materialize(summarise(counts, ["lang", "kind", "item"], n="sum(n)"))
        if counts.where("kind = 'total'").count() > max_languages:
            raise ValueError(f"There are more than {max_languages} languages")
        rank = F.row_number().over(
            Window.partitionBy("lang", "kind").orderBy(F.desc("n"), "item")
        )
        is_char_class = F.col("kind").isin(*CLASSES)
        top_items = (
            counts.where(~is_char_class)
            .withColumn("rank", rank)
            .where(f"rank <= {n_common_words}")
        )
        medians = summarise(
            counts.where(is_char_class),
            ["lang", "kind"],
            n="percentile(int(item), .5, n)",
        )
        rows = (
            top_items.drop("rank")
            .union(medians.selectExpr("lang", "'class'", "kind", "n"))
            .collect()
        )

    stats_by_lang: dict[str, dict[str, dict[str, float]]] = {}
    for lang, kind, item, n in sorted(rows):
        stats_by_lang.setdefault(lang, {}).setdefault(kind, {})[item] = n
    return [
        _build_language_profile(lang, stats)
        for lang, stats in stats_by_lang.items()
        if "word" in stats
    ]


def _compute_divergences(
    texts: pa.Array,
    class_counts: np.ndarray,
    profiles: list[LanguageProfile],
    thresholds: QualityThresholds,
) -> dict[str, np.ndarray]:
    """Compare each text with its nearest profile, by the sum of character and word distances."""
    words = extract_normalized_words(texts)
    n_texts = len(texts)
    common_words = pa.array(
        sorted({word for profile in profiles for word in profile.words}), pa.string()
    )
    word_ids = (
        pc.index_in(words.vocabulary, common_words).fill_null(-1).to_numpy()[words.slot]
    )
    totals = np.bincount(words.row, minlength=n_texts)
    rows = words.row[word_ids >= 0]
    word_ids = word_ids[word_ids >= 0]

    nearest = {
        name: np.full(n_texts, None, object)
        for name in ("reference", "char_distance", "word_distance")
    } | {"divergent": np.zeros(n_texts, bool)}
    min_dist = np.full(n_texts, np.inf)
    for profile in profiles:
        n_bins = len(profile.word_shares)
        word_bins = (
            pc.index_in(common_words, pa.array(profile.words))
            .fill_null(n_bins - 1)
            .to_numpy()
        )
        counts = np.bincount(
            rows * n_bins + word_bins[word_ids], minlength=n_texts * n_bins
        ).reshape(n_texts, n_bins)
        counts[:, -1] += totals - counts.sum(axis=1)
        char_dist = jensen_shannon(class_counts, profile.class_shares)
        word_dist = jensen_shannon(counts, profile.word_shares)
        is_divergent = _exceeds_distance_limit(
            char_dist, class_counts, thresholds.char_distance, thresholds.char_guard
        )
        is_divergent |= _exceeds_distance_limit(
            word_dist, counts, thresholds.word_distance, thresholds.word_guard
        )
        is_closer = char_dist + word_dist < min_dist
        min_dist = np.minimum(char_dist + word_dist, min_dist)
        for name, values in zip(
            nearest, (profile.lang, char_dist, word_dist, is_divergent)
        ):
            nearest[name] = np.where(is_closer, values, nearest[name])
    return nearest


def evaluate_quality(
    docs: DataFrame,
    profiles: list[LanguageProfile],
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add quality metrics and the `kept` flag, replacing existing columns with the same names.

    Words are split on ASCII whitespace. `word_chars` counts their code points, `n_symbols` counts
    `SYMBOLS` characters, `n_dup_lines` counts non-blank lines that duplicate an earlier line, and
    `n_repeat_words` counts words covered by a repeated 5-gram. `base_failed` flags texts with too
    few words (including null or empty texts) or too many repeated words.

    `reference` is the nearest language (ties go to the first), `char_distance` and `word_distance`
    are the distances from it, and `divergent` flags that either is too large. Without profiles,
    the first three are null and `divergent` is false. Results depend only on each row's text, not
    its `lang`. Long texts are never truncated, and an empty input returns no rows.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (_build_class_table(), [*map(tuple, profiles)])
    )

    def create_annotator() -> Annotator:
        class_table = broadcast_model.value[0]
        languages = [LanguageProfile(*fields) for fields in broadcast_model.value[1]]

        def compute_metrics(texts: pa.Array) -> dict:
            text_list = texts.to_pylist()
            counts = np.array(
                [*map(_compute_base_counts, text_list)], np.int64
            ).reshape(-1, len(_BASE_COUNTS))
            distances = _compute_divergences(
                texts,
                _count_char_classes(text_list, class_table),
                languages,
                thresholds,
            )
            return dict(zip(_BASE_COUNTS, counts.T)) | distances

        return compute_metrics

    schema = ", ".join(f"{name} BIGINT" for name in _BASE_COUNTS)
    schema += ", reference STRING, char_distance DOUBLE, word_distance DOUBLE, divergent BOOLEAN"
    is_repetitive = f"100 * n_repeat_words > {thresholds.max_repeat_percent} * n_words"
    return (
        annotate(repartition_if_small(docs), create_annotator, schema)
        .withColumn(
            "base_failed",
            F.expr(f"n_words < {thresholds.min_words} OR {is_repetitive}"),
        )
        .withColumn("kept", F.expr("NOT base_failed AND NOT divergent"))
    )
