"""Helpers for building small test corpora. All texts, keys, insults and chat turns in this directory are synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardlight.schemas import to_ddl

TABLES = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "labels": {"doc_id": "bigint", "quality": "int", "toxic": "int"},
    "benchmark": {"item_id": "bigint", "text": "string"},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
    "conversations": {
        "conv_id": "bigint",
        "turn": "bigint",
        "role": "string",
        "text": "string",
    },
}

_SYLLABLES = "ba de fi go hu ja ke li mo nu pa re si to vu wa".split()

# Column names that the operators use internally.
_CONFLICTING_COLUMNS = (
    "key words size offset score log_ratio findings group bucket block tokens host path rule verdict stretch votes"
    " n_words start kept fingerprint spans toxic row pieces _range column_0 a.b"
).split()


def table(spark: SparkSession, table_name: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a corpus DataFrame, padding short rows with nulls and adding extra columns to test name collisions."""
    schema = to_arrow_schema(StructType.fromDDL(to_ddl(TABLES[table_name])))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    extra_columns = [
        F.lit("extra").alias(name)
        for name in _CONFLICTING_COLUMNS
        if name not in schema.names
    ]
    return spark.createDataFrame(arrow_table).select("*", *extra_columns)


def random_words(rng: random.Random, count: int, max_syllables: int = 4) -> list[str]:
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, max_syllables)))
        for _ in range(count)
    ]


def random_prose(rng: random.Random, num_lines: int) -> str:
    return "\n".join(
        " ".join(random_words(rng, rng.randint(8, 14))).capitalize() + "."
        for _ in range(num_lines)
    )


def with_edge_case_rows(texts: Iterable[str], suffix: str) -> list[tuple]:
    """Enumerate `texts` and append null, blank, duplicate, Unicode and very long rows, some ending in `suffix`."""
    long_text = f"{random_prose(random.Random(0), 6000)}\n{suffix}"
    edge_case_rows = [
        (-1, None),
        (-2, ""),
        (-3, " \t\n\x0b\x0c\r"),
        (-4, long_text),
        (None, suffix),
        (None, None),
    ]
    unicode_row = (-6, f"İẞ ΣΑΣ\xa0K 😀\x1c\x85 é {suffix}")
    return [
        *enumerate(texts),
        *edge_case_rows,
        unicode_row,
        *[(-5, f"twice {suffix}")] * 2,
    ]
