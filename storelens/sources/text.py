"""Headerless comma-separated customer and catalogue files, as stored lines.

A feed table holds one row per raw line: ``file``, ``line_no`` (from 1),
``shop_id`` and ``value``. Parsing follows the connector's rules: blank lines
(white space only) are dropped; trailing commas are removed and the rest is
split at every comma, with no quoting and no trimming; further fields are
ignored. A line with too few fields, or (catalogues) a price or priority that
is not a number, is malformed, and a file holding any malformed line is
rejected whole. Accepted records get sequential ids ``base + k`` in
``(file, line_no)`` order, so a rerun with the same base gives the same ids.

All of it is column expressions plus two shuffles (rejected files, and the
chunked numbering in :func:`storelens.operators.ranking.chunked_positions`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.operators.ranking import chunked_positions

DEFAULT_ID_BASE = 1000

CUSTOMER_FIELDS = ["first_name", "last_name", "email"]
CATALOGUE_FIELDS = ["title", "url", "price", "priority"]

# Lines per numbering chunk: bounds the rows any one window sorts.
CHUNK_LINES = 100_000

# Signed decimal number: optional sign, digits, optional point and fraction.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# Signed whole number.
WHOLE_PATTERN = r"^[+-]?[0-9]+\z"


def is_blank(value: Column) -> Column:
    """True for a line holding nothing but white space."""
    return value.rlike(r"^\s*$")


def split_fields(value: Column) -> Column:
    """Drop all trailing commas, then split at every comma (empty fields kept)."""
    return F.split(F.regexp_replace(value, r",+\z", ""), ",", -1)


def parse_lines(lines: DataFrame, fields: list[str], numeric: bool) -> DataFrame:
    """Non-blank lines with their fields and a reject reason (null for a good line).

    ``reason`` is 'fields' for too few fields and, when ``numeric``, 'number'
    for a price or priority that does not parse.
    """
    parts = split_fields(F.col("value"))
    parsed = (
        lines.dropDuplicates(["file", "line_no"])
        .where(~is_blank(F.col("value")))
        .withColumn("_parts", parts)
    )
    for i, name in enumerate(fields):
        parsed = parsed.withColumn(name, F.get(F.col("_parts"), i))
    reason = F.when(F.size("_parts") < len(fields), F.lit("fields"))
    if numeric:
        bad_number = ~F.col("price").rlike(DECIMAL_PATTERN) | ~F.col("priority").rlike(WHOLE_PATTERN) | (
            F.col("priority").try_cast("int").isNull()
        )
        reason = reason.when(bad_number, F.lit("number"))
    # The reason reads the fields as text, so it is fixed before the numbers are cast.
    parsed = parsed.withColumn("reason", reason).drop("_parts")
    if numeric:
        parsed = parsed.withColumn("price", F.col("price").try_cast("double")).withColumn(
            "priority", F.col("priority").try_cast("int")
        )
    return parsed


def accepted_records(parsed: DataFrame, base: int) -> DataFrame:
    """Records of files without a malformed line, numbered ``base + k`` in (file, line_no) order."""
    bad_files = parsed.where(F.col("reason").isNotNull()).select("file").distinct()
    good = parsed.join(bad_files, "file", "left_anti")
    chunk = F.struct(F.col("file"), F.floor(F.col("line_no") / CHUNK_LINES))
    numbered = chunked_positions(good, [], ["file", "line_no"], chunk)
    return numbered.withColumn("id", (F.lit(base) + F.col("position") - 1).cast("string")).drop(
        "position", "reason"
    )


def rejected_files(parsed: DataFrame) -> DataFrame:
    """Files refused whole, with the number of malformed lines in each."""
    return (
        parsed.where(F.col("reason").isNotNull())
        .groupBy("shop_id", "file")
        .agg(F.count(F.lit(1)).alias("malformed_lines"))
    )


def customer_records(lines: DataFrame, base: int = DEFAULT_ID_BASE, parsed: DataFrame | None = None) -> DataFrame:
    """Customer records of accepted files: id, shop_id, file, line_no, first_name, last_name, email."""
    parsed = parsed if parsed is not None else parse_lines(lines, CUSTOMER_FIELDS, numeric=False)
    return accepted_records(parsed, base).select("id", "shop_id", "file", "line_no", *CUSTOMER_FIELDS)


def catalogue_records(lines: DataFrame, base: int = DEFAULT_ID_BASE, parsed: DataFrame | None = None) -> DataFrame:
    """Catalogue records of accepted files: id, shop_id, file, line_no, title, url, price, priority."""
    parsed = parsed if parsed is not None else parse_lines(lines, CATALOGUE_FIELDS, numeric=True)
    return accepted_records(parsed, base).select("id", "shop_id", "file", "line_no", *CATALOGUE_FIELDS)


def line_rejects(lines: DataFrame, source: str, fields: list[str], numeric: bool) -> DataFrame:
    """Malformed non-blank lines of one feed, with the stored text and the reason."""
    return (
        parse_lines(lines, fields, numeric)
        .where(F.col("reason").isNotNull())
        .select(F.lit(source).alias("source"), "file", "line_no", "value", "reason")
    )


# ---------------------------------------------------------------------------
# DuckDB statements of the same results, used by the tests as independent checks.


def _parsed_sql(table: str, fields: list[str], numeric: bool) -> str:
    picks = ", ".join(f"parts[{i + 1}] AS {name}" for i, name in enumerate(fields))
    number_check = ""
    if numeric:
        number_check = """
         WHEN NOT regexp_full_match(parts[3], '[+-]?[0-9]+(\\.[0-9]+)?')
           OR NOT regexp_full_match(parts[4], '[+-]?[0-9]+')
           OR TRY_CAST(parts[4] AS INTEGER) IS NULL THEN 'number'"""
    return f"""lines AS (
  SELECT DISTINCT file, line_no, shop_id, value FROM {table}
  WHERE NOT regexp_full_match(value, '\\s*')
),
split AS (
  SELECT *, string_split(regexp_replace(value, ',+$', ''), ',') AS parts FROM lines
),
parsed AS (
  SELECT file, line_no, shop_id, value, {picks},
    CASE WHEN len(parts) < {len(fields)} THEN 'fields'{number_check} END AS reason
  FROM split
)"""


def _records_sql(table: str, fields: list[str], numeric: bool, casts: str) -> str:
    return f"""WITH {_parsed_sql(table, fields, numeric)}
SELECT CAST({DEFAULT_ID_BASE} + row_number() OVER (ORDER BY file, line_no) - 1 AS VARCHAR) AS id,
       shop_id, file, line_no, {casts}
FROM parsed
WHERE file NOT IN (SELECT file FROM parsed WHERE reason IS NOT NULL)"""


LOAD_CUSTOMER_TEXT_SQL = _records_sql("customer_text", CUSTOMER_FIELDS, False, "first_name, last_name, email")
LOAD_CATALOGUE_TEXT_SQL = _records_sql(
    "catalogue_text", CATALOGUE_FIELDS, True,
    "title, url, CAST(price AS DOUBLE) AS price, CAST(priority AS INTEGER) AS priority",
)
TEXT_LINE_REJECTS_SQL = f"""WITH {_parsed_sql("customer_text", CUSTOMER_FIELDS, False)}
SELECT 'customer_text' AS source, file, line_no, value, reason FROM parsed WHERE reason IS NOT NULL
UNION ALL
SELECT * FROM (WITH {_parsed_sql("catalogue_text", CATALOGUE_FIELDS, True)}
  SELECT 'catalogue_text' AS source, file, line_no, value, reason FROM parsed WHERE reason IS NOT NULL)"""
