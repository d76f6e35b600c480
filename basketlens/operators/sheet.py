"""Loaded sheet rows to publishable transactions.

A loaded sheet row is kept only if it is complete: no null in any column and
no NaN in a numeric one, checked on all the sheet's columns before any
projection. Each kept row becomes the eight-field transaction record that is
published, serialised as one UTF-8 JSON message body.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens.functions.numeric import parse_decimal, whole_number_text
from basketlens.schemas import TRANSACTION_FIELDS
from basketlens.sources.workbooks import serial_to_timestamp

DATE_TEXT = "yyyy-MM-dd HH:mm:ss"


def utc_text(ts: Column, session_zone: str) -> Column:
    """A timestamp as 'yyyy-MM-dd HH:mm:ss' UTC wall-clock text, whatever the session time zone.

    ``date_format`` renders in the session zone; shifting the instant by that
    zone's offset first makes the rendered wall clock the UTC one.
    """
    return F.date_format(F.to_utc_timestamp(ts, session_zone), DATE_TEXT)


def drop_incomplete(sheet: DataFrame) -> DataFrame:
    """Rows with no null in any column and no NaN in any floating-point column."""
    return sheet.na.drop(how="any")


def sheet_profile(sheet: DataFrame) -> DataFrame:
    """Rows loaded, rows that are complete, and the sheet's column names."""
    complete = F.lit(True)
    for field in sheet.schema.fields:
        c = F.col(f"`{field.name}`")
        ok = c.isNotNull()
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            ok = ok & ~F.isnan(c)
        complete = complete & ok
    return sheet.agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(complete, 1)).alias("complete_rows")
    ).select("rows", "complete_rows", F.array(*[F.lit(c) for c in sheet.columns]).alias("column_names"))


def _text(c: Column, dtype: T.DataType, session_zone: str) -> Column:
    if isinstance(dtype, (T.DoubleType, T.FloatType, T.DecimalType)):
        return whole_number_text(c.cast("double"))
    if isinstance(dtype, T.TimestampType):
        return utc_text(c, session_zone)
    return c.cast("string")


def normalize_transactions(sheet: DataFrame, customer_column: str = "CustomerID", wide_quantity: bool = False) -> DataFrame:
    """Select, rename and cast the eight published fields of each row.

    Quantity is truncated toward zero (as int, or bigint with ``wide_quantity``
    so publishing never loses a large value; null if it does not fit), InvoiceDate becomes
    'yyyy-MM-dd HH:mm:ss' text, and a whole-number id is written without a
    decimal part. A missing column gets the published default ('' or 0).
    """
    types = {f.name: f.dataType for f in sheet.schema.fields}
    zone = sheet.sparkSession.conf.get("spark.sql.session.timeZone")
    source = {name: name for name in TRANSACTION_FIELDS}
    source["CustomerID"] = customer_column
    out = []
    for name in TRANSACTION_FIELDS:
        src = source[name]
        if src not in types:
            default = {"Quantity": F.lit(0), "UnitPrice": F.lit(0.0)}.get(name, F.lit(""))
            out.append(default.alias(name))
            continue
        c = F.col(f"`{src}`")
        if name == "Quantity":
            value = c.cast("double")
            truncated = F.when(value >= 0, F.floor(value)).otherwise(F.ceil(value))
            out.append(truncated.try_cast("long" if wide_quantity else "int").alias(name))
        elif name == "UnitPrice":
            out.append(c.cast("double").alias(name))
        else:
            out.append(_text(c, types[src], zone).alias(name))
    return sheet.select(*out)


def encode_json(transactions: DataFrame) -> DataFrame:
    """One UTF-8 JSON object per row with exactly the eight transaction keys."""
    return transactions.select(F.to_json(F.struct(*[F.col(c) for c in TRANSACTION_FIELDS])).cast("binary").alias("value"))


# ---------------------------------------------------------------- workbook rows

# Published fields and the header text each is read from; the id column has a space.
WORKBOOK_COLUMNS = {
    "InvoiceNo": "InvoiceNo",
    "StockCode": "StockCode",
    "Description": "Description",
    "Quantity": "Quantity",
    "InvoiceDate": "InvoiceDate",
    "UnitPrice": "UnitPrice",
    "CustomerID": "Customer ID",
    "Country": "Country",
}


# Header texts that uploads are known to use, and the field that each one fills.
HEADER_FIELDS = {header: field for field, header in WORKBOOK_COLUMNS.items()} | {"CustomerID": "CustomerID"}


def complete_workbook_rows(rows: DataFrame) -> DataFrame:
    """Sheet rows with a value in every column of their file's header (extra columns included)."""
    return rows.where(F.size("cells") == F.size("header"))


def _cell_text(c: Column, session_zone: str) -> Column:
    return (
        F.when(c.isNull(), F.lit(""))
        .when(c["kind"] == "n", whole_number_text(c["number"]))
        .when(c["kind"] == "d", utc_text(serial_to_timestamp(c["number"]), session_zone))
        .when(c["kind"] == "b", F.when(c["number"] != 0, F.lit("True")).otherwise(F.lit("False")))
        .otherwise(c["text"])
    )


def _cell_number(c: Column, default: float) -> Column:
    return (
        F.when(c.isNull(), F.lit(default))
        .when(c["kind"] == "s", parse_decimal(c["text"]))
        .otherwise(c["number"])
    )


def _first_column(field: str, header_fields: dict[str, str]) -> Column:
    """Header text of the file's leftmost column that fills the field, if there is one."""
    known = [header for header, filled in header_fields.items() if filled == field]
    return F.get(F.filter("header", lambda h: h.isin(known)), F.lit(0))


def workbook_transactions(rows: DataFrame, header_fields: dict[str, str] | None = None) -> DataFrame:
    """The eight published fields of workbook sheet rows; an absent column gets '' or 0.

    ``header_fields`` maps header texts to fields. Of several columns that fill
    one field the leftmost counts. Without it each field has a single header.

    Quantity is truncated toward zero as bigint, so a large value is published
    whole (the landing schema then decides what fits in 32 bits).
    """
    zone = rows.sparkSession.conf.get("spark.sql.session.timeZone")
    out = []
    for name, header in WORKBOOK_COLUMNS.items():
        c = F.col("cells")[_first_column(name, header_fields) if header_fields else F.lit(header)]
        if name == "Quantity":
            value = _cell_number(c, 0.0)
            out.append(F.when(value >= 0, F.floor(value)).otherwise(F.ceil(value)).cast("long").alias(name))
        elif name == "UnitPrice":
            out.append(_cell_number(c, 0.0).cast("double").alias(name))
        else:
            out.append(_cell_text(c, zone).alias(name))
    return rows.select(*out)


def count_missing_columns(rows: DataFrame, into: Observation, header_fields: dict[str, str] | None = None) -> DataFrame:
    """The same rows; counts on the way, per published column (or mapped field), the rows whose file lacks it."""
    if header_fields:
        return rows.observe(into, *(F.count_if(_first_column(name, header_fields).isNull()).alias(name) for name in WORKBOOK_COLUMNS))
    return rows.observe(into, *(F.count_if(~F.array_contains("header", name)).alias(name) for name in WORKBOOK_COLUMNS.values()))
