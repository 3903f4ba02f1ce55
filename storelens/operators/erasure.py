"""Blank the personal data of customers who stopped buying, in stored customers and stored reports.

Names and addresses go, all figures stay. A stored report is edited as text,
and only where a lapsed customer's fields stand, so fields that this library
doesn't know, number formats and the order of fields survive.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.model import minus_years
from storelens.operators import report

LIST = "customersWithStats"
# What a lapsed customer's fields in a report become, as JSON.
BLANKS = {"firstName": '""', "lastName": "null", "email": '""'}
_JSON = json.JSONDecoder(strict=False)
_GAP = re.compile(r"[\s,:]*")


def lapsed_customers(items: DataFrame, as_of: dt.datetime) -> DataFrame:
    """``shop_id, customer_id`` of customers with dated purchases, but none in the calendar year (UTC) before ``as_of`` or later."""
    limit = F.lit(minus_years(as_of.astimezone(dt.timezone.utc)))
    return items.groupBy("shop_id", "customer_id").agg(F.max("purchase_timestamp").alias("last")).where(F.col("last") < limit).drop("last")


def _parts(text: str, at: int) -> Iterator[tuple[int, int]]:
    """Start and end of each value directly inside the JSON object or array that starts at ``at``; names count as values."""
    at = _GAP.match(text, at + 1).end()
    while text[at] not in "]}":
        end = _JSON.raw_decode(text, at)[1]
        yield at, end
        at = _GAP.match(text, end).end()


def _fields(text: str, at: int) -> Iterator[tuple[str, int, int]]:
    """Name of each field of the JSON object at ``at``, with its value's start and end."""
    parts = _parts(text, at)
    for (start, end), value in zip(parts, parts):
        yield json.loads(text[start:end], strict=False), *value


def blank_customers(document: str | None, positions: list[int] | None) -> str | None:
    """The report with the customers at these 1-based positions blanked; null if it can't be searched."""
    if document is None or not positions:
        return document
    wanted, edits = set(positions), []
    try:
        for name, start, _ in _fields(document, _GAP.match(document).end()):
            if name != LIST or document[start] != "[":
                continue
            for position, (first, last) in enumerate(_parts(document, start), 1):
                if position in wanted:
                    found = list(_fields(document, first))
                    edits += [(a, b, BLANKS[field]) for field, a, b in found if field in BLANKS]
                    missing = {"firstName", "email"} - {field for field, _, _ in found}
                    edits.append((last - 1, last - 1, "".join(f',"{field}":""' for field in sorted(missing))))
    except (ValueError, IndexError):
        return None
    out, at = [], 0
    for start, end, value in edits:
        out += [document[at:start], value]
        at = end
    return "".join([*out, document[at:]])


def listed_customers(history: DataFrame) -> DataFrame:
    """One row per customer listed in a valid report, with the report's shop."""
    listed = report.list_elements(history, LIST).join(history.select(F.col("id").alias("report_id"), "shop_id"), "report_id")
    return listed.select("report_id", "position", "shop_id", F.col("e.id").alias("customer_id"), F.col("e.firstName").alias("first_name"),
                         F.col("e.lastName").alias("last_name"), F.col("e.email").alias("email"))


def erase_from_customers(customers: DataFrame, lapsed: DataFrame) -> DataFrame:
    """The stored customers, with names and addresses of lapsed ones blanked."""
    flags = lapsed.select("shop_id", F.col("customer_id").alias("id"), F.lit(True).alias("_gone"))
    kept = customers.join(flags, ["shop_id", "id"], "left")
    blank = {"first_name": F.lit(""), "last_name": F.lit(None), "email": F.lit("")}
    return kept.select(*(F.when(F.col("_gone"), blank[c]).otherwise(F.col(c)).alias(c) if c in blank else c for c in customers.columns))


def erase_from_reports(history: DataFrame, lapsed: DataFrame) -> DataFrame:
    """The stored reports with lapsed customers blanked; a document that doesn't parse can't be searched and becomes null.

    A document is edited whole, as it is stored: one row at a time, without gathering several in one Arrow batch.
    """
    found = listed_customers(history).join(lapsed, ["shop_id", "customer_id"], "left_semi")
    places = found.groupBy(F.col("report_id").alias("id")).agg(F.collect_list("position").alias("_places"))
    blank = F.udf(blank_customers, "string", useArrow=False)
    text = F.when(report.is_document(F.col("report")), blank("report", "_places"))
    return history.join(places, "id", "left").withColumn("report", text).select(*history.columns)


def erased_rows(customers: DataFrame, history: DataFrame, lapsed: DataFrame) -> DataFrame:
    """Every stored and every listed customer as they are now, with whether they count as lapsed."""
    stored = customers.select(
        F.lit("shop_customer").alias("source"), F.lit(0).cast("long").alias("report_id"), F.lit(0).alias("position"),
        "shop_id", F.col("id").alias("customer_id"), "first_name", "last_name", "email")
    rows = stored.unionByName(listed_customers(history).withColumn("source", F.lit("report_history")))
    flags = lapsed.withColumn("_gone", F.lit(True))
    return rows.join(flags, ["shop_id", "customer_id"], "left").select(*stored.columns, F.coalesce("_gone", F.lit(False)).alias("erased"))
