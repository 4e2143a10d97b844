"""Lenient access to the top-level fields of strictly parsed JSON payloads.

Producers send numbers as strings, duplicate keys and nulls in required fields. `with_parsed_json` therefore reads
the requested keys as strings in a single pass, which is enough in nearly every case. Only when the type is ambiguous,
as with 1 and "1", is the payload reparsed as a variant, which preserves types but is several times slower to read.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', '_error')"
_DECIMAL_TEXT = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"
_MAYBE_NOT_A_STRING = r'\A([\[{"]|(true|false|[-+.0-9Ee]+)\z)'

# Maps variant type name prefixes to JSON types.
_JSON_TYPES = {
    "STRI": "string",
    "BIGI": "number",
    "DECI": "number",
    "DOUB": "number",
    "BOOL": "boolean",
    "VOID": "null",
    "ARRA": "array",
    "OBJE": "object",
}

# Spark stops parsing after the first JSON value. To detect trailing content, append the payload's hash as the last
# member and check that it appears in the parsed result.
_PAYLOAD_HASH_SQL = "string(xxhash64(_payload))"

# Spark reformats numbers with a fraction or an exponent, and -0, including inside arrays and objects. If a value may
# have been reformatted, the payload is reparsed with its numbers wrapped in sentinel-delimited strings. The sentinel
# consists of Unicode noncharacters, which are reserved for internal use.
_MAYBE_REFORMATTED = r'\A([\[{]|"?-?Infinity|(0|-?[0-9]+\.[0-9E-]+)\z)'
_NEXT_NUMBER_PATTERN = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)([-+.0-9Ee]++)'
_SENTINEL = "﷐﷯﷐"


def _rtrim_sql(expr: str) -> str:
    return rf"trim(TRAILING ' \t\n\r' FROM {expr})"


def with_parsed_json(
    df: DataFrame, payload_col: str, keys: Collection[str] = ()
) -> DataFrame:
    """Parse `payload_col` and add the helper columns that this module's accessors use to read `keys`.

    Numbers keep their original formatting. Spark's parser supports up to 1,000 levels of nesting and numbers of up
    to 1,000 digits; payloads that exceed these limits are invalid.

    For duplicate keys, the last value is kept. This enables ``spark.sql.variant.allowDuplicateKeys`` on the session.
    It must stay enabled because Spark reads it at execution time, not when the plan is built.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    schema = "".join(f"`{key}` string, " for key in (*keys, "_seal")) + "_error string"
    without_closing_brace = _rtrim_sql(
        "if(endswith(_body, '}'), left(_body, length(_body) - 1), NULL)"
    )
    with_hash = f"""concat(_body, if(endswith(_body, '{{'), '', ','), '"_seal":', {_PAYLOAD_HASH_SQL}, '}}')"""
    is_well_formed = f"_parsed._error IS NULL AND _parsed._seal = {_PAYLOAD_HASH_SQL}"
    needs_reparse = (
        " OR ".join(f"_parsed.`{key}` RLIKE r'{_MAYBE_REFORMATTED}'" for key in keys)
        or "false"
    )
    quoted_numbers = f"""regexp_replace(_sealed, r'{_NEXT_NUMBER_PATTERN}', '$1"{_SENTINEL}$2{_SENTINEL}"')"""
    fields_sql = "".join(
        f"""coalesce(regexp_replace(_marked.`{key}`, '"?{_SENTINEL}"?', ''), _parsed.`{key}`) AS `{key}`, """
        for key in keys
    )
    # The stack generator blocks predicate pushdown, so downstream filters do not reparse the payload.
    return (
        df.selectExpr(
            "*", f"{payload_col} AS _payload", f"{_rtrim_sql(payload_col)} AS _body"
        )
        .selectExpr("* EXCEPT (_body)", f"{without_closing_brace} AS _body")
        .selectExpr("* EXCEPT (_body)", f"{with_hash} AS _sealed")
        .selectExpr(
            "*", f"from_json(_sealed, '{schema}', {_STRICT_JSON_OPTIONS}) AS _parsed"
        )
        .selectExpr(
            "*",
            f"if({is_well_formed} AND ({needs_reparse}), from_json({quoted_numbers}, '{schema}', {_STRICT_JSON_OPTIONS}), NULL) AS _marked",
        )
        .selectExpr(
            "* EXCEPT (_sealed, _parsed, _marked)",
            f"stack(1, if({is_well_formed}, struct({fields_sql}true AS _intact), NULL)) AS _texts",
        )
    )


def _text_sql(key: str) -> str:
    return f"_texts.`{key}`"


def _variant_sql(key: str) -> str:
    return f"variant_get(try_parse_json(_payload), '$.{key}')"


def _has_type_sql(key: str, *json_types: str) -> str:
    prefixes = "|".join(
        prefix for prefix, json_type in _JSON_TYPES.items() if json_type in json_types
    )
    # Keep the parse in a conditional branch, or subexpression elimination would evaluate it eagerly for every row.
    return f"(if({_text_sql(key)} IS NULL, '', schema_of_variant({_variant_sql(key)})) RLIKE '^({prefixes})')"


def is_valid() -> Column:
    """Check whether the payload is exactly one JSON value, of any type."""
    parsed_array = (
        f"try_parse_json(concat('[', _payload, ',', {_PAYLOAD_HASH_SQL}, ']'))"
    )
    hash_matches = (
        f"try_variant_get({parsed_array}, '$[1]', 'string') <=> {_PAYLOAD_HASH_SQL}"
    )
    return F.expr(f"CASE WHEN _texts IS NOT NULL THEN true ELSE {hash_matches} END")


def is_object() -> Column:
    """Check whether the payload is a valid JSON object. Only objects have fields."""
    return F.expr("_texts IS NOT NULL")


def has(*keys: str) -> Column:
    """Check whether the payload is an object containing all `keys`, even if their values are null."""
    all_present = f"forall(array({', '.join(map(repr, keys))}), key -> array_contains(json_object_keys(_payload), key))"
    all_non_null = " AND ".join(f"{_text_sql(key)} IS NOT NULL" for key in keys)
    return F.expr(
        f"CASE WHEN _texts IS NULL THEN false WHEN {all_non_null} THEN true ELSE {all_present} END"
    )


def has_type(key: str, json_type: str) -> Column:
    """Check whether the value has type `json_type`: 'string', 'number', 'boolean', 'array' or 'object'.

    This reparses the payload, so use it only when the string value is ambiguous.
    """
    return F.expr(_has_type_sql(key, json_type))


def text(key: str) -> Column:
    """Return a string value unquoted, or any other value as JSON text; null if missing or null."""
    return F.expr(_text_sql(key))


def scalar_text(key: str) -> Column:
    """Like `text`, but return an empty string for arrays and objects."""
    value = _text_sql(key)
    is_nested = (
        f"substr({value}, 1, 1) IN ('[', '{{') AND NOT {_has_type_sql(key, 'string')}"
    )
    return F.expr(f"if({is_nested}, '', {value})")


def get_string(key: str) -> Column:
    """Return the value if it is a JSON string, otherwise null."""
    return F.expr(
        f"if(NOT {_text_sql(key)} RLIKE r'{_MAYBE_NOT_A_STRING}' OR {_has_type_sql(key, 'string')}, {_text_sql(key)}, NULL)"
    )


def number(key: str) -> Column:
    """Return the value as a double if it is a JSON number, otherwise null."""
    return F.expr(
        f"if({_has_type_sql(key, 'number')}, try_cast({_text_sql(key)} AS double), NULL)"
    )


def get_boolean(key: str) -> Column:
    """Return the value if it is a JSON boolean, otherwise null."""
    return F.expr(
        f"if({_has_type_sql(key, 'boolean')}, {_text_sql(key)} = 'true', NULL)"
    )


def _integer_part_sql(expr: str) -> str:
    """Build SQL for the integer part of a JSON number in scientific notation, capped at 20 digits."""
    significand = (
        rf"trim(LEADING '0' FROM replace(regexp_extract({expr}, r'[0-9.]+', 0), '.'))"
    )
    scale = rf"length(regexp_extract({expr}, r'\.([0-9]+)'))"
    exponent = f"try_cast(regexp_extract({expr}, '[Ee](.+)') AS double)"
    num_digits = (
        f"int(least(greatest(length({significand}) - {scale} + {exponent}, 0), 20))"
    )
    return f"concat(if(startswith({expr}, '-'), '-0', '0'), rpad({significand}, {num_digits}, '0'))"


def get_integer(
    key: str, sql_type: str, *, otherwise: int | None = None, booleans: bool = False
) -> Column:
    """Truncate a number or decimal string toward zero without rounding error; null if it overflows `sql_type`.

    If `booleans` is set, true and false map to 1 and 0. Any other or missing value returns `otherwise`.
    """
    value = _text_sql(key)
    is_boolean = (
        f"{value} IN ('true', 'false') AND {_has_type_sql(key, 'boolean')}"
        if booleans
        else "false"
    )
    return F.expr(
        f"""CASE WHEN {value} RLIKE r'{_DECIMAL_TEXT}' THEN try_cast(substring_index({value}, '.', 1) AS {sql_type})
            WHEN {value} RLIKE '[0-9][Ee]' AND {_has_type_sql(key, "number")} THEN try_cast({_integer_part_sql(value)} AS {sql_type})
            WHEN {is_boolean} THEN int({value} = 'true')
            ELSE {"NULL" if otherwise is None else otherwise} END"""
    )


def explode_fields(df: DataFrame, *keep_cols: Column | str) -> DataFrame:
    """Explode each object into one row per top-level key, with `keep_cols`, ``field_name`` and ``json_type``."""
    fields = F.expr(
        "explode(try_cast(try_parse_json(_payload) AS map<string, variant>)) AS (field_name, _value)"
    )
    json_types = F.create_map(
        *(F.lit(name) for pair in _JSON_TYPES.items() for name in pair)
    )
    json_type = json_types[F.substring(F.schema_of_variant("_value"), 1, 4)]
    return (
        df.filter(is_object())
        .select(*keep_cols, fields)
        .withColumn("json_type", json_type)
        .drop("_value")
    )
