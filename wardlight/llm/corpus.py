"""Corpus table helpers and column expressions shared by the operators."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Matches a run of characters other than ASCII whitespace.
WHITESPACE_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Matches a run of ASCII letters, digits and non-ASCII characters. Assumes A-Z has already been lowercased.
BARE_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# With a few numeric columns, this many rows produce a hash table of tens of megabytes.
MAX_BROADCAST_ROWS = 1_000_000


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table without enforcing a schema. Types vary by producer, so each operator casts the columns it reads."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def escaped_col(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots or backticks."""
    return F.col(f"`{name.replace('`', '``')}`")


def temp_column_name(df: DataFrame) -> str:
    """Return a temporary column name that is longer than any in `df`, so it cannot collide."""
    return "_" * (max(map(len, df.columns)) + 1)


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with replacement characters, keeping the column name."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit(""))).alias(
        column
    )


def select_texts(documents: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and sanitized ``text``, so other columns cannot collide with those an operator adds."""
    return documents.select(F.col("doc_id").cast("bigint"), sanitize_text())


def document_key(*columns: Column | str) -> Column:
    """Build a null-safe join key, ``key``, from ``doc_id`` and a hash of `columns`."""
    return F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64(*columns).alias("digest"),
    ).alias("key")


def ascii_lower(text: Column | str) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def split_on_whitespace(text: Column | str) -> Column:
    return F.regexp_extract_all(text, F.lit(WHITESPACE_WORD_PATTERN), 0)


def extract_normalized_words(text: Column | str) -> Column:
    """Tokenize text into words, dropping ASCII punctuation and lowercasing A-Z."""
    return F.regexp_extract_all(ascii_lower(text), F.lit(BARE_WORD_PATTERN), 0)


def index_array(count: Column) -> Column:
    """Return the indices from 0 to `count` - 1, or an empty array if `count` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if `df` has at most `MAX_BROADCAST_ROWS` rows. Intended for narrow, numeric tables.

    Broadcasting avoids shuffling document text in a join. This triggers a count, so pass a materialized DataFrame.
    """
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df
