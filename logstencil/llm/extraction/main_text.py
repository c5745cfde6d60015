"""Extract the main text of web pages using per-host layout consensus.

On a single page a long teaser can outscore a short article, but pages on one host share a layout.
Each page therefore votes for the DOM path of its highest-scoring container, and text is extracted
from the host's winning path. Pages are parsed once; voting and extraction use materialized outlines.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    coalesce,
    col,
    desc,
    exists,
    expr,
    first,
    flatten,
    get,
    lower,
    regexp_extract,
    row_number,
    sequence,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_schema

from logstencil.llm.extraction.outline import parse_outline
from logstencil.llm.support import arrays
from logstencil.llm.support.frames import bind_once, deduplicate_by_key
from logstencil.operators.lookups import lookup_join
from logstencil.runtime.scratch import materialize

MAX_LAYOUTS = 5
_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(?:www\.)?([^/?#:]+)"

_CONTAINER_TYPE = pa.struct(
    {"start": pa.int32(), "stop": pa.int32(), "path": pa.int64(), "score": pa.float64()}
)
_OUTLINE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "blocks": pa.list_(pa.string()),
        "containers": pa.list_(_CONTAINER_TYPE),
    }
)


def extract_main_text(pages: DataFrame, min_votes: int = 2) -> DataFrame:
    """Return ``page_id, url, text, by_consensus`` for each page in ``page_id, url, html``.

    ``text`` is the article without menus, headers, footers, sidebars, notices, ads, forms, scripts
    and comments. It has one line per block, with HTML entities decoded and whitespace collapsed.

    A path wins on a host if it has at least ``min_votes`` votes and at least a fifth of the top
    path's votes. A page uses the highest-ranked winning path that contains text on that page, and
    yields empty text if winning paths are present but all empty. A page with no winning path, or
    whose URL is null or has no host, falls back to its own highest-scoring container. Ties are
    broken by the lower path hash.

    Null or empty HTML yields empty text, and malformed markup is parsed on a best-effort basis.
    Rows with a null id are dropped; for duplicate ids, the row whose HTML sorts last is used. Long
    pages are not truncated, extra columns are ignored regardless of name, and empty input returns
    an empty result.
    """
    raw_pages = pages.select(col("page_id").cast("long"), "url", "html")
    parsed = deduplicate_by_key(raw_pages, "page_id", "html").mapInArrow(
        _parse_pages, from_arrow_schema(_OUTLINE_SCHEMA)
    )
    best_container = expr(
        "array_min(transform(containers, box -> struct(-box.score, box.path AS path)))"
    )
    outlines = materialize(
        parsed.withColumns(
            {
                "host": regexp_extract(lower("url"), _HOST_PATTERN, 1),
                "own_path": best_container["path"],
                "has_vote": exists("containers", lambda container: container.score > 0),
            }
        )
    )
    with_winners = lookup_join(
        outlines,
        materialize(_rank_paths_by_host(outlines, min_votes)),
        "host",
        "page_id",
    )
    consensus_path = coalesce(
        _select_best_path(min_blocks=1), _select_best_path(min_blocks=0)
    )
    return with_winners.select(
        "page_id",
        "url",
        bind_once(coalesce(consensus_path, "own_path"), _extract_text_at_path).alias(
            "text"
        ),
        consensus_path.isNotNull().alias("by_consensus"),
    )


def _parse_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches_by_bytes(batches, "html"):
        html_sources = batch["html"].cast(pa.binary()).fill_null(b"").to_pylist()
        blocks, containers = zip(
            *(parse_outline(html.decode(errors="replace")) for html in html_sources)
        )
        yield pa.record_batch(
            [batch["page_id"], batch["url"], blocks, containers], _OUTLINE_SCHEMA
        )


def _rank_paths_by_host(outlines: DataFrame, min_votes: int) -> DataFrame:
    """Return ``host, winners``, with each host's winning paths in descending order of votes.

    Votes are pre-aggregated and limited to the top paths before they are collected per host.
    """
    votes = (
        outlines.where("has_vote AND host != ''").groupBy("host", "own_path").count()
    )
    rank_window = Window.partitionBy("host").orderBy(desc("count"), "own_path")
    return (
        votes.where(col("count") >= min_votes)
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") <= MAX_LAYOUTS)
        .withColumn("most", first("count").over(rank_window))
        .where(col("count") * MAX_LAYOUTS >= col("most"))
        .groupBy("host")
        .agg(
            expr(
                "sort_array(collect_list(struct(place, own_path))).own_path AS winners"
            )
        )
    )


def _select_best_path(min_blocks: int) -> Column:
    eligible = F.filter(
        "containers", lambda container: container.stop - container.start >= min_blocks
    )
    return get(array_intersect("winners", eligible["path"]), 0)


def _extract_text_at_path(path: Column) -> Column:
    """Concatenate the blocks of all containers at ``path``. These containers are never nested."""
    matching = F.filter(
        "containers",
        lambda container: (container.path == path) & (container.stop > container.start),
    )
    block_indices = flatten(
        transform(
            matching, lambda container: sequence(container.start, container.stop - 1)
        )
    )
    return array_join(
        transform(block_indices, lambda index: col("blocks")[index]), "\n"
    )
