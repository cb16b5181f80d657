"""Fixture that extends the shared corpus with edge-case texts."""

import pyarrow as pa
import pytest

from tests.llm.texts import EDGE_CASE_TEXTS, shared_table, write_corpus


@pytest.fixture(scope="session")
def corpus(tmp_path_factory) -> str:
    def load_with_edge_cases(name: str, id_col: str, text_col: str) -> pa.Table:
        table = shared_table(name, "sf0.001")
        edge_cases = [
            {id_col: 10_000 + n, text_col: text}
            for n, text in enumerate(EDGE_CASE_TEXTS * 2)
        ]
        return pa.concat_tables([table, pa.Table.from_pylist(edge_cases, table.schema)])

    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=load_with_edge_cases("documents", "doc_id", "text"),
        pages=load_with_edge_cases("pages", "page_id", "html"),
    )
