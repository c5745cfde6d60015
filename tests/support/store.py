"""Access a folder of Parquet tables as plain Python rows or as DuckDB views."""

from functools import cached_property
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from logstencil.sources.tables import SCHEMAS
from tests.support import brute_force

_ARROW_TYPES = {"BIGINT": pa.int64(), "STRING": pa.string(), "DOUBLE": pa.float64()}


def write_rows(path: Path, table: str, rows: list[tuple]) -> None:
    """Write rows to a Parquet file using the given table's schema."""
    columns = [column.split() for column in SCHEMAS[table].split(",")]
    schema = pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in columns])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


class Store:
    def __init__(self, path: str) -> None:
        self.path = path

    @classmethod
    def create(cls, folder: Path, **tables: list[tuple]) -> "Store":
        folder.mkdir(exist_ok=True)
        for name in SCHEMAS:
            write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
        return cls(str(folder))

    def rows(self, table: str) -> list[SimpleNamespace]:
        """Return a table's rows sorted by its first column."""
        data = pq.read_table(f"{self.path}/{table}.parquet")
        return [
            SimpleNamespace(**row)
            for row in data.sort_by(data.column_names[0]).to_pylist()
        ]

    @cached_property
    def messages(self) -> list[SimpleNamespace]:
        return brute_force.messages(self.rows("log_records"))

    @cached_property
    def lines(self) -> list[SimpleNamespace]:
        return [message for message in self.messages if message.tokens]

    def file_texts(self, table: str) -> dict[str, str]:
        """Reconstruct file contents from a table of lines, keyed and sorted by path."""
        rows_by_path = brute_force.group_by_key(
            self.rows(table), lambda row: row.file_path
        )
        return {
            path: "".join(f"{row.line_text}\n" for row in rows_by_path[path])
            for path in sorted(rows_by_path)
        }

    def query(self, sql: str) -> pa.Table:
        with duckdb.connect() as connection:
            for name in SCHEMAS:
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{self.path}/{name}.parquet'"
                )
            return pa.table(connection.sql(sql))


def write_files(folder: Path, texts: dict[str, str]) -> str:
    """Write each text to its relative path under ``folder`` and return the folder's path."""
    folder.mkdir(exist_ok=True)
    for name, text in texts.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
    return str(folder)
