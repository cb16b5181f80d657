"""Small test corpora. All texts, including the offensive and malformed ones, are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import data_dir

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Two WORDS",
    "ÀÉ İ ß ẞ glued wide\u0085next \x1c\x00 end",
    "it's they'll I'D 'quoted' x'sy 12ab3 4.5 ..., \n\n\nlines \n  indented  \n",
    "漢字かな交じり文。😀👍🏽 é <|endoftext|>",
    "1234 !!! ###",
    "same line\nsame line\n\nsame line \n \n \n",
    "a b c d e " * 7,
    "x" * 20_000,
]
DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()}
)


def random_text(
    seed: int, n_words: int, syllables: str = "ba ke li mo nu ra si to ve wu"
) -> str:
    """Generate text from random words of one to four syllables."""
    rng, pool = random.Random(seed), syllables.split()
    return " ".join(
        "".join(rng.choices(pool, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def edge_case_rows() -> list[tuple]:
    """Return `(doc_id, text)` edge cases, including long text, nulls and duplicate IDs and rows."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, random_text(0, 70_000)]))
    return [
        *rows,
        (None, "no id here"),
        (None, None),
        (3, "one"),
        (4, "same id"),
        (-9, "below"),
    ]


def make_documents(
    spark: SparkSession, rows: list[tuple], *conflicting_columns: str
) -> DataFrame:
    """Build a DataFrame from `(doc_id, text[, lang])` rows, plus constant `conflicting_columns`."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    return spark.createDataFrame(table).withColumns(
        {name: F.lit("own") for name in conflicting_columns}
    )


def shared_table(name: str, scale: str = "sf0.01") -> pa.Table:
    """Read a shared test table at the given scale factor."""
    return pq.read_table(f"{data_dir(scale)}/{name}.parquet")


def write_corpus(folder: Path, **tables: pa.Table) -> str:
    """Write the tables to `folder` as Parquet and return its path."""
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, sorted with `in_order`."""
    return in_order(map(tuple, df.select(*columns).collect()))


def in_order(rows) -> list[tuple]:
    """Sort rows by `repr` for a deterministic, null-safe order."""
    return sorted(rows, key=repr)
