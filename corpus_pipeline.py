"""Pipeline that cleans raw documents and tokenizes them into a training corpus.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the data directory that also contains
the `labels` and `benchmark` tables. All stages but the last are filters that return retained rows
unchanged, including any extra columns. Every stage processes the full text of each document and
returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwing.llm.corpus import read_corpus
from driftwing.llm.decontamination import SpacedSeeds, drop_contaminated
from driftwing.llm.queries import (
    TOXICITY_THRESHOLD,
    with_language,
    with_tokens,
    with_toxicity,
)
from driftwing.llm.simhash import drop_near_duplicates
from driftwing.workspace import materialize


def _nest_original_row(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select classifier inputs, nesting the original row in `row` so it cannot be overwritten."""
    return docs.select("doc_id", "text", *extra_cols, F.struct("*").alias("row"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are more likely clean than toxic, or all of them if none is labeled.

    Null or empty texts contribute no features, so they are kept unless most such texts are toxic.
    Duplicate rows are kept or dropped together.
    """
    scored_df = with_toxicity(
        _nest_original_row(docs), read_corpus(spark, sf_dir, "labels")
    )
    return scored_df.where(F.col("score") < TOXICITY_THRESHOLD).select("row.*")


def drop_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of unidentified language, including null texts and texts with no letters.

    A tie between languages counts as unidentified. Duplicate rows are kept or dropped together.
    """
    return (
        with_language(_nest_original_row(docs, "lang"))
        .where("NOT rejected")
        .select("row.*")
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate exact matches, near matches and repeated rows, keeping the lowest doc_id.

    All null, empty and blank texts count as a single duplicate group.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from a benchmark item, or a short item in full.

    Items short enough to match by chance are ignored. Null and empty texts are kept, and duplicate
    rows are kept or dropped together.
    """
    seeds = SpacedSeeds(min_overlap_words=7)
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"), seeds)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `n_tokens` and `ids` for each row, with digests for verification.

    Null or empty texts produce no token ids. Duplicate rows are encoded once per occurrence.
    """
    return with_tokens(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unidentified),
    ("near_dedup", drop_copies),
    ("decontamination", drop_benchmark_leaks),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
