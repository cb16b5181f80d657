"""Test that retries after a mid-task failure, such as executor loss, do not change results."""

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwing.llm import (
    quality,
    queries,
    sharding,
    simhash,
    token_files,
    warc,
    word_bpe,
)
from driftwing.llm.decontamination import find_contamination
from driftwing.llm.lm_scoring import score_texts
from driftwing.llm.pretokens import get_tokenizer_path
from driftwing.llm.resampling import resample
from tests.llm.texts import make_documents, random_text, collect_sorted_rows


def archived(docs: DataFrame, folder: str) -> DataFrame:
    pages = docs.selectExpr("doc_id AS page_id", "lang AS url", "text AS html")
    warc.write_archives(pages, folder, archive_bytes=1)
    return warc.resolve_revisits(warc.read_records(docs.sparkSession, folder))


def tokenized(docs: DataFrame, folder: str) -> DataFrame:
    token_files.write_token_files(
        docs, folder, get_tokenizer_path(queries.OUTPUT_TOKENIZER)
    )
    return token_files.read_documents(docs.sparkSession, folder)


def word_ids(docs: DataFrame, _: str) -> DataFrame:
    return word_bpe.encode(
        docs, word_bpe.read_vocabulary(get_tokenizer_path(queries.WORD_TOKENIZER))
    )


def make_labels(docs: DataFrame) -> DataFrame:
    return docs.selectExpr("doc_id", "int(doc_id % 3 = 0) AS toxic")


def items(docs: DataFrame) -> DataFrame:
    return docs.selectExpr("doc_id AS item_id", "left(text, 300) AS text").where(
        "item_id < 3"
    )


OPERATORS = {
    "warc": archived,
    "token_files": tokenized,
    "shards": lambda docs, folder: sharding.write_shards(
        sharding.assign_shards(docs, range(3)), folder
    ),
    "bpe": lambda docs, _: queries.with_tokens(docs),
    "lm_scoring": lambda docs, _: score_texts(docs, F.lit(True), slot_bits=10),
    "simhash": lambda docs, _: simhash.near_duplicate_groups(docs),
    "toxicity": lambda docs, _: queries.with_toxicity(docs, make_labels(docs)),
    "quality": lambda docs, _: quality.evaluate_quality(
        docs, quality.fit_language_profiles(docs)
    ),
    "language": lambda docs, _: queries.with_language(docs),
    "decontamination": lambda docs, _: find_contamination(docs, items(docs)),
    "resampling": lambda docs, _: resample(docs, items(docs)),
    "periodic_runs": lambda docs, _: queries.report_runs(docs),
    "word_bpe": word_ids,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_task_retry_does_not_change_results(strained, tmp_path, name):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("The executor is lost, as far as this test goes")

    strained.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    docs = make_documents(
        strained, [(n, random_text(n % 30, 2000), "aa") for n in range(40)]
    ).coalesce(1)
    expected = OPERATORS[name](docs, str(tmp_path / "calm"))
    actual = OPERATORS[name](
        docs.mapInArrow(fail_first_attempt, docs.schema), str(tmp_path / "rough")
    )
    assert collect_sorted_rows(actual, *actual.columns) == collect_sorted_rows(
        expected, *expected.columns
    )
