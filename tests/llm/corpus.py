"""Small test corpora and helpers. All text is synthetic."""

from __future__ import annotations

import random
import re
import string
from functools import cache

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from formbook.sources.small import create_small_table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "  Two\tWORDS\n",
    "ÄÖ straße İ ǅ 漢字 🙂🙂\u00a0x \u2028 y\u3000 z\x85 \x1c w",
    "nul\x00inside \x00\x00",
    "it's   they'll 123456 <|endoftext|>\r\n\r\n  end  ",
]
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "doc",
    "tag",
    "key",
    "row",
    "position",
    "label",
    "features",
    "fingerprint",
    "kept",
    "score",
    "a.b`c",
)

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words((text or "").translate(_LOWER_CASE))


def generate_text(seed: int, num_words: int, vocab_size: int = 2_000) -> str:
    """Generate sentences of synthetic words, sampling lower vocabulary indices more often."""
    rng = random.Random(seed)
    sampled_words = (
        _generate_word(int(vocab_size ** rng.random())) for _ in range(num_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in sampled_words)


def documents(spark, rows, num_partitions: int = 3):
    """Create a DataFrame from ``(doc_id, text)`` tuples, or from texts with sequentially assigned IDs."""
    rows = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    return create_small_table(spark, rows, "doc_id long, text string").repartition(
        num_partitions
    )


def with_conflicting_columns(docs_df):
    return docs_df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})


def assert_conflicting_columns_preserved(result_df, *overwritten_columns: str) -> None:
    assert len(set(result_df.columns)) == len(result_df.columns)
    rows = result_df.collect()
    assert rows
    assert all(
        row[name] == "mine"
        for row in rows
        for name in CONFLICTING_COLUMNS
        if name not in overwritten_columns
    )


def read_sample_texts(data_dir: str) -> dict[int, str | None]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def read_sample_labels(data_dir: str, label_column: str) -> dict[int, int]:
    table = pq.read_table(f"{data_dir}/labels.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table[label_column].to_pylist()))


def collect_by_id(result_df, *columns: str) -> dict:
    rows = result_df.select("doc_id", *columns).collect()
    values_by_id = {
        row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows
    }
    assert len(values_by_id) == len(rows)
    return values_by_id


def to_sorted_tuples(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


@cache
def _generate_word(number: int) -> str:
    rng = random.Random(number)
    return "".join(
        rng.choice("bdfgklmnprstvz") + rng.choice("aeioué")
        for _ in range(1 + len(str(number)))
    )
