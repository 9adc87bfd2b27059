"""Small test corpora and helpers. All text defined here is synthetic."""

import os
import random
import re
import string
from collections.abc import Iterable
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "count key lane row rank score kept shard slot start length offset ids words place weight "
    "block bucket partition sequence_id license directory window trains dotted.name"
).split()


def generate_text(seed: int, num_words: int, alphabet: str = "aeinorst") -> str:
    """Generate random words from ``alphabet``. Shorter words repeat more often."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(1, 6))) for _ in range(num_words)
    )


LONG_TEXT = generate_text(0, 30_000)
# Covers nulls, blanks, long text, duplicate texts and rows, conflicting ids and int64 boundary ids.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, LONG_TEXT),
    (5, "The same few words"),
    (6, "the  SAME few\nwords"),
    (7, "A row that comes twice"),
    (7, "A row that comes twice"),
    (8, "an earlier text"),
    (8, "the greater text"),
    (None, "A row without an id"),
    (-(2**63), "Ünï  çödé 日本語 🙂 İ \x00 it's"),
    (2**63 - 1, "12 345 !!"),
]


def deduplicate_texts(rows: Iterable[tuple]) -> dict[int, str]:
    """Map each non-null id to its lexicographically greatest text, treating null text as empty."""
    return dict(sorted((row[0], row[1] or "") for row in rows if row[0] is not None))


def table(
    spark: SparkSession, rows: Iterable[tuple], **column_types: pa.DataType
) -> DataFrame:
    """Create a DataFrame from tuples with the given schema. Missing trailing values are null."""
    records = [dict(zip(column_types, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, pa.schema(column_types)))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text[, lang])`` tuples."""
    return table(spark, rows, doc_id=pa.int64(), text=pa.string(), lang=pa.string())


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add dummy columns whose names collide with the operators' internal columns."""
    return df.select(
        "*",
        *[
            lit("x").alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ],
    )


def read_sample_rows(sf_dir: str, name: str, *columns: str) -> list[tuple]:
    """Read the selected columns of a sample table as row tuples."""
    arrow_table = pq.read_table(Path(sf_dir, f"{name}.parquet"), columns=list(columns))
    return list(zip(*arrow_table.to_pydict().values()))


def collect_by_doc_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by ``doc_id``, asserting that the key is unique."""
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}


def reference_split_words(
    text: str | None, pattern: str = r"[^\x20\x09-\x0D]+"
) -> list[str]:
    """Split text into words, lowercasing ASCII letters only."""
    return re.findall(pattern, (text or "").translate(_LOWER))


@cache
def tokenizer(name: str = "byte_bpe_50k.json") -> Tokenizer:
    """Load a public tokenizer from ``TOKENIZER_DIR``."""
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], name)))


def reference_encode(text: str) -> list[int]:
    """Encode the full text in a single call and return its token ids."""
    return tokenizer().encode(text, add_special_tokens=False).ids
