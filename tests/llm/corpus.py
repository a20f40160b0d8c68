"""Small test corpora. All text here is synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import create_df

Document = tuple[int | None, str | None]

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Intermediate and output column names used by the operators, plus a mixed-case and a dotted name.
CONFLICTING_COLUMN_NAMES = (
    "row doc variant data copies start end spans removed kept kept_bytes candidates size group shard slot "
    "ticket lot offset n_words failed_rules block component rank score part messages Excerpt a.b"
).split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate random text in which every fourth word is a stop word. Different seeds share no word 5-grams."""
    rng = random.Random(seed)
    random_words = (
        "".join(rng.choices(string.ascii_lowercase + "éß", k=rng.randint(4, 8)))
        for _ in range(n_words)
    )
    return " ".join(
        rng.choice(["the", "of", "und"]) if n % 4 == 2 else word
        for n, word in enumerate(random_words)
    )


def replace_words(text: str, *positions: int, mark: object = "") -> str:
    """Replace the words at the given positions with placeholders."""
    return " ".join(
        f"edit{n}x{mark}" if n in positions else word
        for n, word in enumerate(text.split(" "))
    )


def words_of(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, lowercasing only A-Z."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER_CASE))


EDGE_CASE_DOCUMENTS: list[Document] = [
    (-5, None),
    (9001, ""),
    (9002, " \t\n\v\f\r "),
    (9003, "One"),
    (9004, "oNE\n"),
    (9005, "É é ß\x1c\x85 \x00 日本語 👩‍👩‍👧 é <|endoftext|> it's 3.14"),
    (9006, "ab" * 1500),
    (9007, "la " * 700),
    (2**62, generate_text(9008, 120)),
    (9009, generate_text(9009, 90)),
    (9009, generate_text(9009, 90)),
    (9010, generate_text(9010, 90)),
    (9010, generate_text(9011, 90)),
    (None, generate_text(9012, 90)),
    (None, None),
    (9013, generate_text(9013, 40_000)),
]


def documents(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows."""
    return create_df(spark, "doc_id bigint, text string", rows)


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    """Add each column in ``CONFLICTING_COLUMN_NAMES`` with its name as the value, plus a map column."""
    extra_columns = [F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES]
    return rows.select(
        "*",
        *extra_columns,
        F.create_map(F.lit("key"), F.lit(None).cast("int")).alias("notes"),
    )


def write_documents_table(folder: Path, rows: Iterable[Document]) -> str:
    """Write the rows as a ``documents`` table of three Parquet files, and return the path of ``folder``."""
    rows = [
        {"doc_id": doc_id, "text": text, "lang": None, "n_chars": len(text or "")}
        for doc_id, text in rows
    ]
    schema = pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "n_chars": pa.int64(),
        }
    )
    (folder / "documents.parquet").mkdir()
    for part in range(3):
        pq.write_table(
            pa.Table.from_pylist(rows[part::3], schema),
            folder / f"documents.parquet/{part}.parquet",
        )
    return str(folder)


def load_sample_documents(folder: Path) -> list[Document]:
    """Load (doc_id, text) rows from the sample ``documents`` table in ``folder``."""
    return list(
        zip(
            *pq.read_table(folder / "documents.parquet", columns=["doc_id", "text"])
            .to_pydict()
            .values()
        )
    )
