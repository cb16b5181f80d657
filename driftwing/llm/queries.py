"""Queries that run each operator with production parameters on a full table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwing.llm import bpe, resampling, sharding, token_files, warc, word_bpe
from driftwing.llm.corpus import in_fold, read_corpus
from driftwing.llm.decontamination import find_contamination
from driftwing.llm.language import fit_dictionaries, identify_language
from driftwing.llm.lm_scoring import score_texts
from driftwing.llm.periodic_runs import find_runs
from driftwing.llm.pretokens import get_tokenizer_path
from driftwing.llm.quality import fit_language_profiles, evaluate_quality
from driftwing.llm.simhash import near_duplicate_groups
from driftwing.llm.toxicity import fit_toxicity, score_toxicity
from driftwing.workspace import output_root

# Each model holds out one fifth of the documents from training for evaluation.
CLASSIFIER_FOLD = 0
LANGUAGE_MODEL_FOLD = 1
TOXICITY_THRESHOLD = 0.5
BPE_RANKS = "byte_bpe_multi_50k.tiktoken"
OUTPUT_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
N_SHARDS = 64


def with_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score toxicity with a model fitted on the labelled documents outside the held-out fold."""
    return score_toxicity(
        docs, fit_toxicity(docs, labels.where(~in_fold(CLASSIFIER_FOLD)))
    )


def with_language(docs: DataFrame) -> DataFrame:
    """Identify languages with dictionaries fitted on the documents outside the held-out fold."""
    return identify_language(
        docs, fit_dictionaries(docs.where(~in_fold(CLASSIFIER_FOLD)))
    )


def with_tokens(docs: DataFrame) -> DataFrame:
    """Return each row's `doc_id`, token count and `ids`, with hashes of the ids and decoded bytes."""
    ranks = bpe.read_ranks(get_tokenizer_path(BPE_RANKS))
    return bpe.decode(bpe.encode(docs, ranks), ranks).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS ARRAY<STRING>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "ids",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(read_corpus(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and its nearest labelled examples."""
    scored = with_toxicity(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "labels")
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    held_out = in_fold(CLASSIFIER_FOLD).alias("held_out")
    return scored.select("doc_id", held_out, "score", predicted, "evidence")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, distances from the nearest language, and filter result."""
    docs = read_corpus(spark, data_dir)
    return evaluate_quality(docs, fit_language_profiles(docs)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "reference", "char_distance", "word_distance"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hashes of each document's token ids and decoded bytes."""
    return with_tokens(read_corpus(spark, data_dir)).drop("ids")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and whether it was rejected for a low margin."""
    held_out = in_fold(CLASSIFIER_FOLD).alias("held_out")
    predictions = with_language(read_corpus(spark, data_dir))
    return predictions.select(
        "doc_id", held_out, "lang_pred", "score", "margin", "rejected"
    )


def shard_placement(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write the documents to shards and read back each document's slot and shard."""
    assigned = sharding.assign_shards(read_corpus(spark, data_dir), range(N_SHARDS))
    stored = sharding.write_shards(assigned, f"{output_root(spark, out_dir)}/shards")
    return stored.select("doc_id", "slot", "shard")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under the context-mixing and unigram models."""
    held_out = in_fold(LANGUAGE_MODEL_FOLD)
    scored = score_texts(read_corpus(spark, data_dir), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a passage from a benchmark item, with evidence of the match."""
    docs = read_corpus(spark, data_dir)
    benchmark = read_corpus(spark, data_dir, "benchmark")
    return find_contamination(docs, benchmark)


def warc_round_trip(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives and read back each page's record metadata."""
    warc_dir = f"{output_root(spark, out_dir)}/warc"
    warc.write_archives(read_corpus(spark, data_dir, "pages"), warc_dir)
    return warc.resolve_revisits(warc.read_records(spark, warc_dir))


def token_file_round_trip(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write the token files and read back each document's offset, token count and checksum."""
    docs = read_corpus(spark, data_dir)
    tokens_dir = f"{output_root(spark, out_dir)}/tokens"
    token_files.write_token_files(
        docs, tokens_dir, get_tokenizer_path(OUTPUT_TOKENIZER)
    )
    stored = token_files.read_documents(spark, tokens_dir)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def importance_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight relative to the benchmark, and its rank if sampled."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    log_ratios = resampling.fit_log_ratios(
        docs, read_corpus(spark, data_dir, "benchmark")
    )
    ranked = resampling.rank_samples(
        resampling.add_importance_weights(docs, log_ratios).drop("text")
    )
    return ranked.select("doc_id", "n_features", "weight", "score", "rank")


def report_runs(docs: DataFrame) -> DataFrame:
    """Return each row's strongest periodic run, with hashes of all its runs and collapsed text."""
    run_lines_expr = r"transform(runs, x -> concat(concat_ws(',', x.start, x.length, x.period), '\n'))"
    return find_runs(docs.select("doc_id", "text")).selectExpr(
        "doc_id",
        "bigint(size(runs)) AS n_runs",
        "strongest.*",
        "1000 * strongest.length DIV strongest.period AS exponent_milli",
        f"sha2(array_join({run_lines_expr}, ''), 256) AS runs_sha256",
        "sha2(collapsed, 256) AS collapsed_sha256",
    )


def periodic_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which documents contain periodic runs, with the position and repetition count."""
    return report_runs(read_corpus(spark, data_dir))


def word_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hashes of each document's end-of-word BPE token ids and decoded text."""
    vocabulary = word_bpe.read_vocabulary(get_tokenizer_path(WORD_TOKENIZER))
    return word_bpe.round_trip(read_corpus(spark, data_dir), vocabulary).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS ARRAY<STRING>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


QUERIES = {
    query.__name__: query
    for query in (
        simhash_groups,
        toxicity_scores,
        quality_verdicts,
        bpe_round_trip,
        language_predictions,
        shard_placement,
        language_model_scores,
        benchmark_overlaps,
        warc_round_trip,
        token_file_round_trip,
        importance_draws,
        periodic_run_report,
        word_bpe_round_trip,
    )
}
