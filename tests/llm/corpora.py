"""Small synthetic corpora for the tests."""

import random
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, lit, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from logstencil.llm.tables import SCHEMAS
from logstencil.runtime.literals import create_literal_df
from tests.llm.brute_force import TextsById
from tests.support.store import Store

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    """anchor before block cell copies count data fingerprint gram host id lines
    n_words node pos position quality rank row score size spans start stop target vector weight
    words _salt""".split()
)


def make_random_text(seed: int, n_words: int) -> str:
    """Generate ``n_words`` random words, with a different text for each seed."""
    rng = random.Random(seed)
    lengths = rng.choices(range(2, 8), k=n_words)
    return " ".join(
        "".join(rng.choices("abcdefghilmnorstué", k=length)) for length in lengths
    )


EDGE_CASE_TEXTS: TextsById = {
    -(2**63): make_random_text(1, 40),
    -7: None,
    -6: "",
    -5: " \t\n\r\n ",
    -4: "One",
    -3: "ONE two",
    -2: "İstanbul \u212a\u00a0x\x1fy 😀 e\u0301 \x00 ΟΔΟΣ it's <|endoftext|> 12,5",
    -1: make_random_text(1, 40),
    2**63 - 1: make_random_text(2, 60_000),
}


def get_texts_by_id(store: Store) -> TextsById:
    return {row.doc_id: row.text for row in store.rows("documents")}


def make_documents_df(
    spark: SparkSession, texts: TextsById, sources: dict | None = None
) -> DataFrame:
    rows = [
        (doc_id, text, None, (sources or {}).get(doc_id), None)
        for doc_id, text in texts.items()
    ]
    return create_literal_df(spark, rows, SCHEMAS["documents"])


def add_noise_rows_and_columns(df: DataFrame, content_col: str = "text") -> DataFrame:
    """Add rows and columns that must not affect an operator's result.

    Adds an exact duplicate, a null-id copy and a null-content copy of each row, plus columns whose
    names conflict with the operators' internal columns.
    """
    id_col = df.columns[0]
    nulled_dfs = (
        df.withColumn(name, when(lit(False), col(name)))
        for name in (id_col, content_col)
    )
    duplicated_df = (
        df.union(df).union(next(nulled_dfs)).union(next(nulled_dfs)).coalesce(3)
    )
    return duplicated_df.withColumns(
        {name: create_map() for name in CONFLICTING_COLUMN_NAMES}
    )


def write_corpus(folder: Path, **tables: Sequence[tuple]) -> str:
    """Write every corpus table under ``folder``. Tables with no rows given are written empty."""
    folder.mkdir(exist_ok=True)
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)
