"""Compression-based language identification.

A text compresses best against a sample of its own language. Each language's sample is used as a
raw-content Zstandard dictionary. A text is compressed with every dictionary and assigned the
language that gives the smallest output.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftwing.llm.corpus import (
    Annotator,
    annotate,
    hash_sample_filter,
    repartition_if_small,
    sanitize_text,
)
from driftwing.operators.columns import summarise
from driftwing.workspace import write_counted

UNDETERMINED = "und"
# Compress in segments; otherwise a long text would match itself more than the dictionary.
_SEGMENT_BYTES = 1024
_LETTER = r"\p{L}"


class LanguageDictionaries(NamedTuple):
    """Languages in alphabetical order and their corresponding dictionary samples."""

    languages: list[str]
    samples: list[bytes]


def _letters_only(texts: pa.Array) -> pa.Array:
    """Normalise texts to lines of lowercase words. Digits and punctuation carry little signal."""
    return pc.replace_substring_regex(
        pc.utf8_lower(texts), r" *[^\pL\pM\n ][^\pL\pM\n]*", " "
    )


def _build_sample(excerpts: list[str], max_bytes: int) -> bytes:
    """Join excerpts into a sample of at most `max_bytes` bytes.

    Lines are deduplicated so that near-duplicates and boilerplate do not waste dictionary space.
    """
    lines = dict.fromkeys(line for excerpt in excerpts for line in excerpt.splitlines())
    return "\n".join(lines).encode()[:max_bytes]


def fit_dictionaries(
    docs: DataFrame,
    dictionary_bytes: int = 128 * 1024,
    texts_per_language: int = 512,
    max_languages: int = 256,
) -> LanguageDictionaries:
    """Build a dictionary per `lang` from excerpts of at most `texts_per_language` distinct texts.

    Texts are sampled by hash. Rows with a null language or no letters are ignored. More than
    `max_languages` languages raises ValueError, which bounds the data collected and broadcast.
    """
    labelled = docs.select("lang", sanitize_text()).where(F.col("lang").isNotNull())
    labelled = labelled.where(F.col("text").rlike(_LETTER)).withColumn(
        "lot", F.xxhash64("text")
    )
    lang_counts = write_counted(
        summarise(labelled, ["lang"], n="approx_count_distinct(lot)")
    )
    if lang_counts.n_rows > max_languages:
        raise ValueError(
            f"{lang_counts.n_rows} languages are more than max_languages allows"
        )

    excerpt_length = 4 * dictionary_bytes // texts_per_language
    excerpt_expr = f"substring(text, greatest((length(text) - {excerpt_length}) DIV 2, 1), {excerpt_length})"
    with_counts = labelled.join(F.broadcast(lang_counts.rows), "lang")
    candidates = with_counts.where(
        hash_sample_filter(F.col("lot"), F.col("n"), texts_per_language)
    )
    sample_rank = F.row_number().over(Window.partitionBy("lang").orderBy("lot"))
    deduplicated = summarise(
        candidates, ["lang", "lot"], excerpt=f"min({excerpt_expr})"
    )
    excerpts = (
        deduplicated.withColumn("turn", sample_rank)
        .where(f"turn <= {texts_per_language}")
        .toArrow()
    )
    excerpts = excerpts.sort_by([("lang", "ascending"), ("turn", "ascending")])
    excerpts_by_lang: dict[str, list[str]] = {}
    for lang, excerpt in zip(excerpts["lang"], _letters_only(excerpts["excerpt"])):
        excerpts_by_lang.setdefault(lang.as_py(), []).append(excerpt.as_py())
    samples = [
        _build_sample(texts, dictionary_bytes) for texts in excerpts_by_lang.values()
    ]
    return LanguageDictionaries(list(excerpts_by_lang), samples)


def _build_compressor(sample: bytes, level: int) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(
        sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    # The window must span the dictionary, and matches as short as a syllable should count.
    params = zstandard.ZstdCompressionParameters.from_level(
        level, source_size=_SEGMENT_BYTES, dict_size=len(sample), min_match=4
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _get_compressed_sizes(texts: pa.Array, compressors: list) -> np.ndarray:
    """Return the compressed size in bytes of each normalised text under each compressor."""
    segments, row_indices = [], []
    for row_index, text in enumerate(
        _letters_only(texts).cast(pa.binary()).to_pylist()
    ):
        for start in range(0, len(text), _SEGMENT_BYTES):
            segments.append(text[start : start + _SEGMENT_BYTES])
            row_indices.append(row_index)
    segment_sizes = (
        [len(compressor.compress(segment)) for segment in segments]
        for compressor in compressors
    )
    row_indices = np.array(row_indices, np.int64)
    return np.column_stack(
        [
            np.bincount(row_indices, sizes, minlength=len(texts))
            for sizes in segment_sizes
        ]
    )


def identify_language(
    docs: DataFrame,
    dictionaries: LanguageDictionaries,
    min_margin: float = 0.02,
    level: int = 5,
) -> DataFrame:
    """Add `lang_pred`, `score`, `margin` and `rejected`, replacing columns of those names.

    `margin` is the fraction of bytes the best language saves over the runner-up, or over using no
    dictionary if that compresses better. Predictions below `min_margin` are still returned but
    marked `rejected`. `score` is the prediction's probability, assuming each byte saved doubles
    the odds. Ties go to the language that sorts first.

    Null texts, texts without letters, and all texts when there are no dictionaries are labelled
    `und` and rejected, with zero score and margin. Each row is classified on its text alone. Long
    texts are not truncated, and an empty input returns an empty result.
    """
    labels = np.array([*dictionaries.languages, UNDETERMINED], object)
    broadcast_samples = docs.sparkSession.sparkContext.broadcast(dictionaries.samples)

    def create_annotator() -> Annotator:
        compressors = [
            _build_compressor(sample, level)
            for sample in (*broadcast_samples.value, b"")
        ]
        find_letter = regex.compile(_LETTER).search

        def classify_batch(texts: pa.Array) -> dict:
            sizes = _get_compressed_sizes(texts, compressors)
            lang_sizes = sizes[:, : max(len(labels) - 1, 1)].copy()
            has_letters = np.array(
                [find_letter(text) is not None for text in texts.to_pylist()], bool
            )
            is_classifiable = has_letters & (len(labels) > 1)
            best_index = lang_sizes.argmin(axis=1)
            best_size = lang_sizes.min(axis=1)
            sizes[np.arange(len(texts)), best_index] = sizes.max(axis=1)
            margin = is_classifiable * np.maximum(
                1 - best_size / np.maximum(sizes.min(axis=1), 1), 0
            )
            return {
                "lang_pred": labels[np.where(is_classifiable, best_index, -1)],
                "score": is_classifiable
                / np.exp2(best_size[:, None] - lang_sizes).sum(axis=1),
                "margin": margin,
                "rejected": ~is_classifiable | (margin < min_margin),
            }

        return classify_batch

    schema_ddl = "lang_pred STRING, score DOUBLE, margin DOUBLE, rejected BOOLEAN"
    return annotate(repartition_if_small(docs), create_annotator, schema_ddl)
