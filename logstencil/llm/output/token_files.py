"""Read and write token files: plane-compressed token ids with an index for random access.

The output folder holds two Parquet tables, so Spark's commit protocol handles executor failures:

``chunks``
    One file per shard, sorted by ``doc_id``. Each row is a chunk of complete documents whose token
    ids are split into fixed-size blocks and compressed by :class:`PlaneLayout`. Each row stores
    its layout and can be decoded independently.
``index``
    One row per chunk, with its ``file``, document id range, global token offset (``start``), and
    size in tokens and bytes. It is written last, so it also serves as the completion marker.
"""

import os
from collections.abc import Iterator, Sequence
from dataclasses import asdict
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from logstencil.llm.output.planes import PlaneLayout
from logstencil.llm.output.tokenizing import ID_TYPE, Encoder, Vocabulary
from logstencil.llm.support import arrays
from logstencil.llm.support.frames import with_prefix_sum
from logstencil.operators.lookups import broadcast_if_small
from logstencil.runtime.files import escape_glob, unused

CHUNK_TEXT_BYTES = 4 << 20

_CHUNK_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "chunk": pa.int32(),
        "first_doc_id": pa.int64(),
        "last_doc_id": pa.int64(),
        "start_in_shard": pa.int64(),
        "n_ids": pa.int64(),
        "n_bytes": pa.int64(),
        "block_ids": pa.int32(),
        "plane_bits": pa.int32(),
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int64()),
        "blocks": pa.list_(pa.list_(pa.binary())),
    }
)
# Chunks are large and already compressed, so skip compression and dictionaries and flush early.
_CHUNK_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "4",
}


def write_token_files(
    documents: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    layout: PlaneLayout = PlaneLayout(),
) -> None:
    """Tokenize documents and write the ids to ``folder``, which must not already hold token files.

    The session's shuffle settings determine the number of shards. Texts are not truncated, and a
    null or empty text encodes to just the end-of-document token. Rows with a null id are dropped.
    Rows with duplicate ids are all written, ordered by text, to preserve upsampled copies from
    mixing. Invalid UTF-8 is replaced with U+FFFD. Extra columns are ignored regardless of name,
    and empty input produces files that read back as empty.
    """
    spark = documents.sparkSession
    index_path = unused(spark, f"{folder}/index")
    encoder = spark.sparkContext.broadcast(Encoder(vocabulary))
    texts_df = documents.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(text, '') AS text"
    ).dropna()
    sorted_df = texts_df.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    encode = partial(_encode_chunks, encoder, layout, CHUNK_TEXT_BYTES)
    chunks = sorted_df.mapInArrow(encode, from_arrow_schema(_CHUNK_SCHEMA))
    chunks.write.options(**_CHUNK_WRITE_OPTIONS).parquet(f"{folder}/chunks")

    index_columns = [
        "shard",
        "chunk",
        "first_doc_id",
        "last_doc_id",
        "n_ids",
        "n_bytes",
    ]
    entries = _scan_chunks(spark, folder).selectExpr(
        *index_columns, "_metadata.file_name AS file"
    )
    index = with_prefix_sum(entries, "n_ids", "chunk", "shard")
    index.withColumnRenamed("before", "start").write.parquet(index_path)


def read_chunk_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``shard, chunk, first_doc_id, last_doc_id, n_ids, n_bytes, file, start`` per chunk."""
    return spark.read.parquet(escape_glob(f"{folder}/index"))


def read_token_files(
    spark: SparkSession, folder: str, doc_ids: tuple[int, int] | None = None
) -> DataFrame:
    """Return ``doc_id, start, n_tokens, ids`` per stored document.

    ``start`` is the document's global token offset, and ``ids`` holds its token ids as
    little-endian unsigned 32-bit integers. If ``doc_ids`` gives an inclusive ``(min, max)`` range,
    the index is used to prune chunks outside it. Corrupt blocks fail checksum validation.
    """
    index = read_chunk_index(spark, folder)
    if doc_ids:
        overlaps = (col("last_doc_id") >= doc_ids[0]) & (
            col("first_doc_id") <= doc_ids[1]
        )
        files = [
            row.file
            for row in index.where(overlaps).select("file").distinct().collect()
        ]
        chunks = _scan_chunks(spark, folder, files).where(overlaps)
    else:
        chunks = _scan_chunks(spark, folder)
    shard_offsets = broadcast_if_small(
        index.where("chunk = 0").select("shard", "start")
    )
    documents = chunks.join(shard_offsets, "shard").mapInArrow(
        _decode_chunks, "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY"
    )
    return documents.where(col("doc_id").between(*doc_ids)) if doc_ids else documents


def _scan_chunks(
    spark: SparkSession, folder: str, files: Sequence[str] = ("",)
) -> DataFrame:
    paths = [escape_glob(f"{folder}/chunks/{file}") for file in files]
    return spark.read.schema(from_arrow_schema(_CHUNK_SCHEMA)).parquet(*paths)


def _encode_chunks(
    encoder: Broadcast,
    layout: PlaneLayout,
    text_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    # Each task has one core, so disable tokenizer threading to avoid oversubscribing the CPU.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    token_offset = 0
    for chunk_index, batch in enumerate(
        arrays.split_batches_by_bytes(batches, "text", text_bytes)
    ):
        ids, lengths = encoder.value.encode(batch["text"])
        blocks, doc_ids = layout.compress(ids), batch["doc_id"].to_numpy()
        chunk = {
            "shard": TaskContext.get().partitionId(),
            "chunk": chunk_index,
            "first_doc_id": doc_ids[0],
            "last_doc_id": doc_ids[-1],
            "start_in_shard": token_offset,
            "n_ids": len(ids),
            "n_bytes": sum(len(frame) for frames in blocks for frame in frames),
            **asdict(layout),
            "doc_ids": doc_ids,
            "lengths": lengths,
            "blocks": blocks,
        }
        yield pa.RecordBatch.from_pylist([chunk], _CHUNK_SCHEMA)
        token_offset += len(ids)


def _decode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index in range(len(batch)):
            (chunk,) = batch.slice(row_index, 1).to_pylist()
            layout = PlaneLayout(chunk["block_ids"], chunk["plane_bits"])
            ids = layout.decompress(chunk["blocks"], chunk["n_ids"])
            lengths = np.array(chunk["lengths"])
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_ids"],
                    "start": chunk["start"]
                    + chunk["start_in_shard"]
                    + arrays.offsets(lengths)[:-1],
                    "n_tokens": lengths,
                    "ids": arrays.to_binary_array(
                        ids.tobytes(), lengths * ID_TYPE.itemsize
                    ),
                }
            )
