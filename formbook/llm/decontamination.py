"""Detect benchmark contamination, including partial matches, typos and differences in case or punctuation."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from formbook.llm.frames import (
    DOCUMENT_KEY,
    Columns,
    join_by_document,
    select_keyed_texts,
    map_blocks,
    store,
    temp_column_name,
    sanitize_text,
)
from formbook.llm.qgram_index import PassageIndex, MatchTolerance
from formbook.operators.joins import union_all

MAX_INDEX_CHARACTERS = 4_000_000
"""Approximate number of benchmark characters indexed at once. Larger benchmarks require multiple corpus scans."""


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    index_characters: int = MAX_INDEX_CHARACTERS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``contaminated``, ``n_items``, ``min_edits`` and ``matches`` columns.

    ``benchmark`` has ``item_id`` and ``text`` columns. A document is contaminated if it contains a segment of
    an item, within ``tolerance``. ``matches`` lists each matched ``item_id`` with the edit distance (``edits``)
    of its closest segment. ``min_edits`` is the minimum of those distances, or null for a clean document.

    Null and empty texts on either side never match. Items that share an id count as one item. Each row of
    ``docs`` is evaluated on its own text, even if its id is null or duplicated.
    """
    annotated_docs, matches_column = _with_benchmark_matches(
        docs, benchmark, tolerance, index_characters, id_column, text_column
    )
    matches = F.sort_array(F.coalesce(matches_column, F.array()))
    output_columns = {
        "contaminated": F.col(matches_column).isNotNull(),
        "n_items": F.size(matches),
        "min_edits": F.array_min(F.col(matches_column)["edits"]),
        "matches": matches,
    }
    return annotated_docs.withColumns(output_columns).drop(matches_column)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    index_characters: int = MAX_INDEX_CHARACTERS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows that :func:`flag_contamination` would flag and return the rest unchanged."""
    annotated_docs, matches_column = _with_benchmark_matches(
        docs, benchmark, tolerance, index_characters, id_column, text_column
    )
    return annotated_docs.where(F.col(matches_column).isNull()).drop(matches_column)


def _with_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance,
    index_characters: int,
    id_column: str,
    text_column: str,
) -> tuple[DataFrame, str]:
    """Return ``docs`` with an array column of benchmark matches, and the name of that column."""
    join_key = temp_column_name()
    matches_column = temp_column_name()
    keyed_docs = docs.withColumn(join_key, F.xxhash64(id_column, text_column))
    texts = select_keyed_texts(keyed_docs, join_key, text_column).withColumn(
        "text", sanitize_text("text")
    )

    items = benchmark.select("item_id", sanitize_text("text").alias("text")).distinct()
    num_scans = (
        1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // index_characters
    )
    scan_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_scans))
    matches = union_all(
        store(
            _search(texts, items.where(scan_id == scan).toArrow(), tolerance), "matches"
        )
        for scan in range(num_scans)
    )
    best_matches = matches.groupBy(*DOCUMENT_KEY, "item_id").agg(
        F.min("edits").alias("edits")
    )
    return (
        join_by_document(
            keyed_docs,
            best_matches,
            matches_column,
            join_key,
            text_column,
            may_be_few=True,
        ).drop(join_key),
        matches_column,
    )


def _search(texts: DataFrame, items: pa.Table, tolerance: MatchTolerance) -> DataFrame:
    index = PassageIndex(items["text"].to_pylist(), tolerance)
    item_ids = items["item_id"].combine_chunks()

    def search_partition(blocks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in blocks:
            row_indices, passage_indices, edits = index.search(
                block["text"].to_pylist()
            )
            keys = {name: block[name].take(row_indices) for name in DOCUMENT_KEY}
            yield {**keys, "item_id": item_ids.take(passage_indices), "edits": edits}

    id_type = from_arrow_type(item_ids.type).simpleString()
    return map_blocks(
        texts, search_partition, f"doc long, tag int, item_id {id_type}, edits int"
    )
