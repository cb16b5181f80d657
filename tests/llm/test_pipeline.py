"""Test the pipeline end to end on injected documents, and every query on empty tables."""

import re

import pyarrow as pa
import pytest

import corpus_pipeline
from driftwing import cli
from driftwing.llm import queries
from driftwing.workspace import materialize
from tests.llm.texts import edge_case_rows, shared_table, write_corpus
from tests.support import recorded_plans, read_stored_table

CONFLICTING_COLUMNS = (
    "score",
    "evidence",
    "rejected",
    "margin",
    "fingerprint",
    "row",
    "seed",
    "ids",
)


def test_each_stage_drops_its_target_document_and_keeps_clean_documents(
    spark, tmp_path
):
    docs, labels, benchmark = map(shared_table, ("documents", "labels", "benchmark"))
    labelled_docs = docs.to_pandas().merge(labels.to_pandas())
    clean = labelled_docs[
        (labelled_docs.toxic == 0)
        & (labelled_docs.quality == 1)
        & (labelled_docs.lang == "en")
    ]
    # Reverse the word order to get new texts in the same language. The insults are synthetic test data.
    new_texts = [
        " ".join(text.split()[::-1])
        for text in clean.text[clean.n_chars > 2000].unique()
    ]
    injected = {
        5000: new_texts[0],
        5001: f"{new_texts[1]} stupid idiot, worthless scum",
        5002: "Привет 1234",
        5003: new_texts[0].replace(" ", "  "),
        5004: f"{new_texts[2]} {benchmark['text'][0]}",
    }
    rows = [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in [*injected.items(), *edge_case_rows()]
    ]
    docs = pa.concat_tables([docs, pa.Table.from_pylist(rows, docs.schema)])
    for name in CONFLICTING_COLUMNS:
        docs = docs.append_column(name, pa.repeat("own", len(docs)))
    folder = write_corpus(tmp_path, documents=docs, labels=labels, benchmark=benchmark)

    filtered = original = spark.read.parquet(f"{folder}/documents.parquet")
    for id_offset, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1], start=2):
        filtered = materialize(stage(spark, filtered, folder))
        assert filtered.dtypes == original.dtypes
        remaining_ids = {
            row.doc_id for row in filtered.where("doc_id >= 5000").collect()
        }
        assert remaining_ids == {5000, *range(5000 + id_offset, 5005)}
    assert filtered.exceptAll(original).isEmpty() and filtered.count() > 0.7 * len(docs)
    tokens = corpus_pipeline.STAGES[-1][1](spark, filtered, folder).select(
        "doc_id", "decoded_sha256"
    )
    assert set(tokens.collect()) == set(
        filtered.selectExpr("doc_id", "sha2(text, 256)").collect()
    )


def test_cli_runs_query(spark, corpus, tmp_path):
    options = ["--out-dir", str(tmp_path), "--save", str(tmp_path / "result")]
    cli.main(["shard_placement", corpus, *options], queries.QUERIES)
    assert (
        len(read_stored_table(tmp_path / "result"))
        == len(read_stored_table(tmp_path / "shards"))
        > 0
    )


@pytest.mark.parametrize("query", [*queries.QUERIES.values(), corpus_pipeline.run])
def test_empty_tables_return_no_rows_and_plans_avoid_cross_joins(
    spark, tmp_path, query
):
    names = ("documents", "labels", "benchmark", "pages")
    folder = write_corpus(tmp_path, **{name: shared_table(name)[:0] for name in names})
    with recorded_plans() as plans:
        assert query(spark, folder).collect() == []
    assert not re.search("NestedLoop|Cartesian|BatchEvalPython", "".join(plans))
