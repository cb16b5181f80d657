"""Benchmark contamination detection using spaced seeds (Ma, Tromp and Li, 2002).

A document is contaminated if `window` consecutive words match a benchmark item, allowing a few
substitutions. A seed is the hash of the words at a mask's 1 positions; words at its 0 positions
are ignored. Masks are validated to be lossless: wherever substitutions fall in a window, at least
one seed avoids them all. Every seed match is verified against its context words, so the result is
exact. Only built-in Spark functions are used.

An item shorter than a window must match in full, at no higher substitution rate. Short items use
their own shorter masks and, if present, require a second pass over the corpus. Every item is
searched and each hit is reported with its length. The length threshold applies only to the
`contaminated` flag.

The corpus is not shuffled. Its seeds are pre-filtered against a bounded-size broadcast bit set of
the benchmark's seeds, and only those that pass enter the join with their context words.

A phrase shared by many items would cause join fan-out, pairing each hit with all of them. These
hot seeds are instead extended on both sides of the join, once for each possible alignment of an
overlap around the seed. Passages with the same extended seed match a text identically, so they are
deduplicated to the lowest item id. This bounds the work per hit independently of the benchmark.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwing.llm.corpus import repartition_if_small, sanitize_text
from driftwing.operators.columns import derive, project, summarise
from driftwing.operators.lookup import broadcast_if_small, materialize_lookup
from driftwing.operators.ranking import keep_first, keep_last
from driftwing.workspace import CountedTable, materialize, write_counted

_WORDS = r"regexp_extract_all(lower(text), '[\\p{L}\\p{M}\\p{N}]+', 0)"
# The bit set has at most 2^21 rows of 64 bits (16 MiB), regardless of the benchmark's size.
_FILTER_ROW = "shiftrightunsigned(seed, 43)"
_FILTER_BIT = "shiftleft(1L, int(seed & 63))"


@dataclass(frozen=True)
class SpacedSeeds:
    """Overlap criteria and the seed masks used to detect overlaps."""

    window: int = 13
    max_substitutions: int = 2
    masks: tuple[str, ...] = ("11001111", "11101011")
    # Shorter overlaps, such as "of the", occur by chance and do not count as contamination.
    min_overlap_words: int = 7

    def __post_init__(self) -> None:
        if len({len(mask) for mask in self.masks}) != 1 or not all(self.kept_places):
            raise ValueError("Masks must be equally long and each keep a word")
        if not 1 <= self.min_overlap_words <= self.window:
            raise ValueError("min_overlap_words must be from 1 to the window")
        seed_placements = [
            {start + pos for pos in positions}
            for positions in self.kept_places
            for start in range(self.lead + 1)
        ]
        for substituted in combinations(range(self.window), self.max_substitutions):
            if not any(seed.isdisjoint(substituted) for seed in seed_placements):
                raise ValueError(
                    f"These masks would miss substitutions at {substituted}"
                )

    @property
    def span(self) -> int:
        """The mask length in words."""
        return len(self.masks[0])

    @property
    def lead(self) -> int:
        """The maximum number of words a window can extend past its seed on either side."""
        return self.window - self.span

    @property
    def kept_places(self) -> list[list[int]]:
        """The positions of the 1s in each mask."""
        return [_get_mask_positions(mask) for mask in self.masks]

    def allowed(self, n_words: int) -> int:
        """Return the number of substitutions allowed in an item no longer than a window."""
        return self.max_substitutions * n_words // self.window

    def short_mask(self, n_words: int) -> str:
        """Return a lossless mask for a short item.

        The item fits more disjoint copies of the mask than it allows substitutions.
        """
        return "1" * (n_words // (self.allowed(n_words) + 1))


def _get_mask_positions(mask: str) -> list[int]:
    return [pos for pos, bit in enumerate(mask) if bit == "1"]


def _enumerate_alignments(
    offsets: range, n_words: int, allowed: int, masks: Sequence[str]
) -> list[dict]:
    """List every alignment of an `n_words` overlap around a seed from one of the masks.

    Each has the overlap's `first` and `last` position in the seed's context, and the positions
    that must be `equal`. At most `allowed` positions may differ, all of them ignored by the seed.
    """
    seed_positions = [
        {pos - offsets.start for pos in _get_mask_positions(mask)} for mask in masks
    ]
    starts = range(len(masks[0]) - n_words - offsets.start, 1 - offsets.start)
    return [
        {
            "first": positions[0],
            "last": positions[-1],
            "equal": sorted({*positions} - {*substituted}),
        }
        for positions in (range(start, start + n_words) for start in starts)
        for n_substitutions in range(allowed + 1)
        for substituted in combinations(positions, n_substitutions)
        if any(seed.isdisjoint(substituted) for seed in seed_positions)
    ]


def _extract_seeds(texts: DataFrame, masks: Sequence[str]) -> DataFrame:
    """Split `text` into `words` and emit one `seed` row per mask and word position `at`."""
    span = min(map(len, masks))
    positions_expr = (
        f"if(size(words) >= {span}, sequence(0, size(words) - {span}), NULL)"
    )

    def build_seed_expr(mask: str) -> str:
        seed_words = ", ".join(
            f"get(words, at + {pos})" for pos in _get_mask_positions(mask)
        )
        return f"xxhash64({int(mask, 2)}, {seed_words})"

    # With a plain `explode`, Spark would infer a filter that tokenizes each text a second time.
    return (
        texts.withColumn("words", F.expr(_WORDS))
        .selectExpr("*", f"explode_outer({positions_expr}) AS at")
        .where("at IS NOT NULL")
        .selectExpr(
            "*",
            f"explode_outer(array({', '.join(map(build_seed_expr, masks))})) AS seed",
        )
    )


def _context_words(offsets: range) -> str:
    """Build a SQL array of the words at `offsets` from the seed's start, null if out of bounds."""
    return f"array({', '.join(f'get(words, at + {i})' for i in offsets)})"


def _extend_seeds(
    rows: DataFrame, words: str, alignments: list[dict], condition: str = "true"
) -> DataFrame:
    """Emit one row per alignment that fits in the context `words`, rehashing `seed` to cover it."""
    schema = "ARRAY<STRUCT<first: INT, last: INT, equal: ARRAY<INT>>>"
    aligned = derive(
        rows, way=f"explode(from_json('{json.dumps(alignments)}', '{schema}'))"
    )
    in_bounds = f"{words}[way.first] IS NOT NULL AND {words}[way.last] IS NOT NULL"
    seed_expr = f"xxhash64(seed, way, transform(way.equal, place -> {words}[place]))"
    return derive(aligned.where(f"{in_bounds} AND {condition}"), seed=seed_expr).drop(
        "way"
    )


def _candidates(
    hits: DataFrame, passages: CountedTable, alignments: list[dict]
) -> DataFrame:
    """Join each hit to at most `len(alignments)` candidate passages for verification."""
    seed_counts = summarise(passages.rows, ["seed"], n_passages="count(1)")
    hot_seeds = write_counted(seed_counts.where(f"n_passages > {len(alignments)}"))
    if not hot_seeds.n_rows:
        return hits.join(broadcast_if_small(passages), "seed")

    def split_by_frequency(rows: DataFrame) -> list[DataFrame]:
        return [
            rows.join(broadcast_if_small(hot_seeds), "seed", how)
            for how in ("left_anti", "left_semi")
        ]

    rare_hits, hot_hits = split_by_frequency(materialize(hits))
    rare_passages, hot_passages = split_by_frequency(passages.rows)
    is_full_overlap = "way.last - way.first + 1 = overlap_words"
    hot_passages = _extend_seeds(hot_passages, "passage", alignments, is_full_overlap)
    passage_lookup = rare_passages.unionByName(
        keep_first(hot_passages, ["seed"], ["item_id NULLS LAST", "passage"])
    )
    probe_hits = rare_hits.unionByName(_extend_seeds(hot_hits, "found", alignments))
    return probe_hits.join(materialize_lookup(passage_lookup), "seed")


def _verify_seed_matches(
    text_seeds: DataFrame,
    item_seeds: DataFrame,
    offsets: range,
    count: str,
    alignments: list[dict],
) -> DataFrame:
    """Return the seed matches whose substitution count (`changed`) is at most `allowed`.

    `count` is a SQL expression that counts substitutions between the text's context (`found`) and
    the item's context (`passage`).
    """
    keys = ["seed", "span", "allowed", "overlap_words"]
    item_seeds = project(item_seeds, "item_id", *keys, passage=_context_words(offsets))
    # Deduplicate passages shared by templated items before the join, keeping the lowest item id.
    passages = write_counted(
        summarise(item_seeds, [*keys, "passage"], item_id="min(item_id)")
    )
    bit_set = summarise(
        project(passages.rows, "seed", filter_row=_FILTER_ROW),
        ["filter_row"],
        filter_bits=f"bit_or({_FILTER_BIT})",
    )

    in_bit_set = F.expr(
        f"{_FILTER_ROW} = filter_row AND filter_bits & {_FILTER_BIT} != 0"
    )
    filtered_seeds = text_seeds.join(F.broadcast(bit_set), in_bit_set, "left_semi")
    hits = project(
        filtered_seeds,
        "doc_id",
        "text_hash",
        "at",
        "seed",
        found=_context_words(offsets),
    )
    # Rebalancing reduces skew from runs of contaminated texts, and keeps the large verification
    # expression out of the whole-stage codegen loop over all words.
    return (
        _candidates(hits.hint("rebalance"), passages, alignments)
        .withColumn("changed", F.expr(count))
        .where("changed <= allowed")
        .select(
            "doc_id",
            "text_hash",
            "item_id",
            "changed",
            "at",
            "seed",
            "span",
            "overlap_words",
        )
    )


def _find_window_hits(
    texts: DataFrame, items: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    """Find hits for items at least one window long.

    Each hit is scored by the best window that contains the seed in both the text and the item.
    """
    items = items.where(f"n_words >= {seeds.window}")
    items = derive(
        items, span=F.lit(seeds.span), allowed=F.lit(seeds.max_substitutions)
    )
    offsets = range(-seeds.lead, seeds.window)
    mismatches = [f"int(found[{i}] != passage[{i}])" for i in range(len(offsets))]
    window_sums = [
        " + ".join(mismatches[i : i + seeds.window]) for i in range(seeds.lead + 1)
    ]
    substitutions_expr = f"least(NULL, {', '.join(window_sums)})"
    alignments = _enumerate_alignments(
        offsets, seeds.window, seeds.max_substitutions, seeds.masks
    )
    return _verify_seed_matches(
        _extract_seeds(texts, seeds.masks),
        _extract_seeds(items, seeds.masks),
        offsets,
        substitutions_expr,
        alignments,
    )


def _find_short_item_hits(
    texts: DataFrame, items: DataFrame, seeds: SpacedSeeds, lengths: list[int]
) -> DataFrame:
    """Find hits for short items of the given `lengths`. The whole item must lie within the text."""
    masks = {n: seeds.short_mask(n) for n in lengths}

    def extract_item_seeds(n: int) -> DataFrame:
        seed_rows = _extract_seeds(items.where(f"n_words = {n}"), [masks[n]])
        return derive(
            seed_rows, span=F.lit(len(masks[n])), allowed=F.lit(seeds.allowed(n))
        )

    offsets = range(min(len(masks[n]) - n for n in lengths), max(lengths))
    substitutions_expr = " + ".join(
        f"if(passage[{i}] IS NULL, 0, int(found[{i}] != passage[{i}]))"
        for i in range(len(offsets))
    )
    item_seeds = reduce(lambda acc, df: acc.union(df), map(extract_item_seeds, lengths))
    alignments = [
        alignment
        for n in lengths
        for alignment in _enumerate_alignments(offsets, n, seeds.allowed(n), [masks[n]])
    ]
    return _verify_seed_matches(
        _extract_seeds(texts, sorted({*masks.values()})),
        item_seeds,
        offsets,
        substitutions_expr,
        alignments,
    )


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    """Return a materialized lookup table of the longest overlaps per (`doc_id`, `text_hash`)."""
    items = derive(
        benchmark.select("item_id", sanitize_text()), n_words=f"size({_WORDS})"
    )
    items = derive(items, overlap_words=f"least(n_words, {seeds.window})")
    texts = repartition_if_small(
        docs.select("doc_id", F.xxhash64("text").alias("text_hash"), sanitize_text())
    )
    verified_hits = _find_window_hits(texts, items, seeds)
    short_lengths = (
        items.where(f"n_words BETWEEN 1 AND {seeds.window - 1}")
        .select("n_words")
        .distinct()
    )
    if lengths := sorted(n_words for [n_words] in short_lengths.collect()):
        verified_hits = verified_hits.union(
            _find_short_item_hits(texts, items, seeds, lengths)
        )
    stats_by_length = summarise(
        verified_hits,
        ["doc_id", "text_hash", "overlap_words"],
        n_hits="count(DISTINCT at, seed)",
        item_id="min(item_id)",
        substitutions="min(changed)",
        first_word="min(at)",
        last_word="max(at + span) - 1",
    )
    longest_overlaps = keep_last(
        stats_by_length, ["doc_id", "text_hash"], ["overlap_words"]
    )
    return materialize_lookup(
        derive(
            longest_overlaps, contaminated=f"overlap_words >= {seeds.min_overlap_words}"
        )
    )


def _overlap_join_condition(docs: DataFrame, overlaps: DataFrame):
    same_text = F.xxhash64(docs["text"]) == overlaps["text_hash"]
    return same_text & docs["doc_id"].eqNullSafe(overlaps["doc_id"])


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return `doc_id`, a `contaminated` flag and match details for each input row.

    `benchmark` has columns `item_id` and `text`. Words are lowercased runs of letters and digits,
    so matching ignores punctuation. `overlap_words` is the length of the longest overlap: either a
    window or an entire shorter item. A text is contaminated if this is at least
    `seeds.min_overlap_words`. Among overlaps of that length, `n_hits` is the number of verified
    seeds, `item_id` is the lowest item id, `substitutions` is the minimum substitution count, and
    `first_word` and `last_word` give the zero-based range covered by the seeds.

    Null or empty texts and items never match, and long ones are not truncated. Rows with a null or
    duplicate doc_id are evaluated on their own text. An empty benchmark flags no rows, and an
    empty corpus returns an empty result. Other columns are ignored.
    """
    texts = docs.select("doc_id", "text")
    overlaps = _find_overlaps(texts, benchmark, seeds)
    return texts.join(
        overlaps, _overlap_join_condition(texts, overlaps), "left"
    ).select(
        texts["doc_id"],
        F.coalesce("contaminated", F.lit(False)).alias("contaminated"),
        F.coalesce("n_hits", F.lit(0)).alias("n_hits"),
        *("item_id", "substitutions", "first_word", "last_word", "overlap_words"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop the rows that `find_contamination` would flag, leaving all columns unchanged."""
    overlaps = _find_overlaps(docs, benchmark, seeds).where("contaminated")
    return docs.join(overlaps, _overlap_join_condition(docs, overlaps), "left_anti")
