"""Small test corpora with synthetic text generated from random syllables."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, create_map, lit

from tests.support import make_df

SCHEMA = "doc_id long, text string, lang string, source string"
_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va wi yo ze än él".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "Two WORDS",
    "no break space \u0085 here\x1c and\x00nul",
    "emoji 🔥🌧 é 漢字 ÄÖÜ",
    "a\n\na\r\na\n \na\n",
    "y" * 70_000,
]

# Column names that the operators use internally.
_CONFLICTING_COLUMNS = "key row spans place part number position fingerprint size copies count group stratum _salt".split()


def generate_prose(seed: int, n_words: int, words_per_line: int = 12) -> str:
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    lines = (
        " ".join(words[start : start + words_per_line])
        for start in range(0, n_words, words_per_line)
    )
    return "\n".join(f"{line.capitalize()}." for line in lines)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark: SparkSession, rows: Iterable[str | None | tuple]) -> DataFrame:
    """Build a documents DataFrame from texts (assigned IDs from 0) or ``(doc_id, text, ...)`` tuples."""
    return make_df(
        spark,
        SCHEMA,
        (
            row if isinstance(row, tuple) else (doc_id, row)
            for doc_id, row in enumerate(rows)
        ),
    )


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    extra_columns = {name: lit(name) for name in _CONFLICTING_COLUMNS}
    return docs.withColumns(
        {**extra_columns, "dotted.name": create_map(lit("a"), lit(1))}
    )


def collect_sorted_rows(df: DataFrame, *sort_columns: str) -> list[dict]:
    return (
        df.orderBy(*(asc_nulls_last(name) for name in sort_columns or ["doc_id"]))
        .toArrow()
        .to_pylist()
    )
