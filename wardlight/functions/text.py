"""String helpers shared across jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_WHITE_SPACE = " \t\n\x0b\x0c\r"


def trim_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing ASCII whitespace; Spark's ``trim`` strips only spaces."""
    return F.btrim(text, F.lit(ASCII_WHITE_SPACE))


def has_content(text: Column) -> Column:
    """Check whether the string contains a non-whitespace character; null for null input."""
    return text.rlike(r"\P{javaWhitespace}")


def zone_name(zone: Column | str) -> Column:
    """Normalize a zone name by trimming whitespace and converting to uppercase."""
    return F.upper(trim_whitespace(zone))


def parse_strict_integer(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a bigint; null on overflow or any other input, including whitespace."""
    return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("bigint"))


def stable_id(*key_cols: Column | str) -> Column:
    """Hash `key_cols` into a deterministic ID that is stable across retries and replays."""
    return F.md5(F.concat_ws("|", *key_cols))
