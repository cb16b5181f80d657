"""SimHash near-duplicate detection using a grid join on per-segment bit counts.

Each fingerprint is split into segments whose popcounts are the coordinates of a grid cell.
Flipping a bit changes one coordinate by one, so the Manhattan distance between two cells is a
lower bound on the Hamming distance between their fingerprints. Cells within distance d are found
by expanding each side by half of d and joining on the cell. Every candidate pair is then checked
against its actual Hamming distance, so the matches are exact.

Exact duplicates share a fingerprint, which enters the join only once.
"""

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from driftwing.llm.components import connected_components
from driftwing.llm.corpus import annotate, repartition_if_small
from driftwing.operators.columns import derive_once, summarise
from driftwing.operators.lookup import materialize_lookup
from driftwing.operators.ranking import keep_first
from driftwing.workspace import materialize

HASH_SEED = 42
_SHINGLES_PER_BATCH = 2**16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the SimHash (bitwise majority of the shingle hashes) as a signed 64-bit integer."""
    words = text.lower().split()
    width = min(shingle_words, len(words))
    n_shingles = len(words) - width + 1 if words else 0
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, n_shingles, _SHINGLES_PER_BATCH):
        shifted_words = (
            words[start + i : start + i + _SHINGLES_PER_BATCH] for i in range(width)
        )
        shingles = map(b" ".join, zip(*shifted_words))
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )


def add_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add a SimHash `fingerprint` computed from each text's words, with A-Z lowercased.

    A text shorter than `shingle_words` is a single shingle. A null or blank text hashes to zero.
    """

    def compute_fingerprints(texts: pa.Array) -> dict:
        encoded = texts.cast(pa.binary()).to_pylist()
        return {"fingerprint": [fingerprint(text, shingle_words) for text in encoded]}

    return annotate(
        repartition_if_small(docs), lambda: compute_fingerprints, "fingerprint BIGINT"
    )


def _grid_cell_expr(segment_bits: int) -> str:
    """Return SQL for the packed grid cell id, replacing each segment with its popcount."""
    mask = 2**segment_bits - 1
    return " | ".join(
        f"shiftleft(bigint(bit_count(shiftrightunsigned(fingerprint, {shift}) & {mask})), {shift})"
        for shift in range(0, 64, segment_bits)
    )


def _expand_to_nearby_cells(
    points: DataFrame, radius: int, segment_bits: int
) -> DataFrame:
    """Pair each fingerprint with every cell within Manhattan distance `radius` of its own."""
    moves = [
        (0, 0),
        *((shift, delta) for shift in range(0, 64, segment_bits) for delta in (-1, 1)),
    ]
    move_structs = ", ".join(
        f"struct({shift} AS axis, {delta} AS move)" for shift, delta in moves
    )
    coord_expr = f"(shiftrightunsigned(cell, axis) & {2**segment_bits - 1})"
    next_cell_expr = f"cell ^ shiftleft({coord_expr} ^ ({coord_expr} + move), axis)"
    for step in range(radius):
        points = (
            points.selectExpr("*", f"inline(array({move_structs}))")
            .where(f"{coord_expr} + move BETWEEN 0 AND {segment_bits}")
            .selectExpr("fingerprint", f"{next_cell_expr} AS cell")
        )
        points = points.distinct() if step else points
    return points


def find_close_pairs(
    fingerprints: DataFrame, max_distance: int = 2, segment_bits: int = 2
) -> DataFrame:
    """Return the fingerprint pairs `a` < `b` within Hamming distance `max_distance`.

    Input fingerprints must be distinct. A pair appears once per cell it joins on. Two-bit segments
    give about 2^45 effective cells, so collisions stay rare among tens of billions of
    fingerprints. Wider segments expand to fewer cells, which helps for distances over 2, but
    produce more false-positive candidates.
    """
    if segment_bits not in (1, 2, 4, 8, 16, 32) or max_distance < 0:
        raise ValueError(
            "segment_bits must divide 32, and max_distance must not be negative"
        )
    points = derive_once(
        fingerprints.select("fingerprint"), cell=_grid_cell_expr(segment_bits)
    )
    left = _expand_to_nearby_cells(
        points, max_distance // 2, segment_bits
    ).withColumnRenamed("fingerprint", "a")
    right = _expand_to_nearby_cells(
        points, -(-max_distance // 2), segment_bits
    ).withColumnRenamed("fingerprint", "b")
    candidates = left.join(right.hint("merge"), "cell")
    return candidates.where(f"a < b AND bit_count(a ^ b) <= {max_distance}").select(
        "a", "b"
    )


def _build_duplicate_groups(
    fingerprinted: DataFrame, max_distance: int, segment_bits: int
) -> DataFrame:
    """Return `fingerprint`, `root`, `component_id` and `group_size` for multi-row groups."""
    fingerprint_stats = materialize(
        summarise(fingerprinted, ["fingerprint"], least="min(doc_id)", n="count(1)")
    )
    roots = connected_components(
        find_close_pairs(fingerprint_stats, max_distance, segment_bits)
    )
    members = materialize(
        fingerprint_stats.join(
            roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        .where("n > 1 OR root IS NOT NULL")
        .withColumn("root", F.coalesce("root", "fingerprint"))
    )
    group_stats = summarise(
        members, ["root"], component_id="min(least)", group_size="sum(n)"
    )
    return materialize(
        members.select("fingerprint", "root").join(materialize(group_stats), "root")
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    segment_bits: int = 2,
) -> DataFrame:
    """Return `doc_id`, `fingerprint`, `component_id` and `group_size` for each input row.

    `component_id` is the minimum doc_id in the connected component, where edges link fingerprints
    within Hamming distance `max_distance`. Null and blank texts have fingerprint zero and are
    matched normally. Duplicate rows are each returned and counted. A null doc_id is never chosen
    to identify a group. Other columns are ignored, long texts are not truncated, and empty input
    gives empty output.
    """
    texts = docs.select("doc_id", "text")
    fingerprinted = materialize(add_fingerprints(texts, shingle_words).drop("text"))
    grouped = fingerprinted.join(
        _build_duplicate_groups(fingerprinted, max_distance, segment_bits),
        "fingerprint",
        "left",
    )
    return grouped.selectExpr(
        "doc_id",
        "fingerprint",
        "coalesce(component_id, doc_id) AS component_id",
        "coalesce(group_size, 1) AS group_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    segment_bits: int = 2,
) -> DataFrame:
    """Keep exactly one row per group from `near_duplicate_groups`, with its columns unchanged.

    The row with the smallest doc_id is kept (nulls last), with ties broken by a hash of the text.
    The selection runs without the text column. Texts are shuffled only if there are too many
    dropped row ids to broadcast, and then only once and without skew, regardless of group size.
    """
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "text")
    tiebreakers = {"tie": F.xxhash64("text"), "row_no": F.monotonically_increasing_id()}
    # Row ids are read only from the materialized table, so task retries cannot change them.
    fingerprinted = materialize(
        add_fingerprints(rows, shingle_words).withColumns(tiebreakers).drop("text")
    )
    groups = _build_duplicate_groups(fingerprinted, max_distance, segment_bits)
    members = materialize(fingerprinted.drop("row").join(groups, "fingerprint"))
    representatives = keep_first(
        members.where("doc_id <=> component_id"), ["root"], ["tie", "row_no"]
    )
    duplicate_ids = materialize_lookup(
        members.select("row_no").join(representatives, "row_no", "left_anti")
    )
    return fingerprinted.join(duplicate_ids, "row_no", "left_anti").select("row.*")
