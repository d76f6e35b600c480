"""Parsing a text that must be exactly one JSON value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_object(text: Column, fields: str) -> Column:
    """The struct with ``fields`` (DDL) if the text is one JSON object and nothing else, otherwise null.

    Spark's parser stops after the first value. So the text is read within a
    larger object, once as a field and once as the only item of a list. Text
    that closes the list early breaks the field, and text that adds fields
    breaks the list. The object ends with the text's own hash, which a text that
    closes the whole object early would have to contain. A field of another type
    is null by itself.
    """
    end = F.xxhash64(text)
    wrapped = F.concat(F.lit('{"once":'), text, F.lit(',"v":['), text, F.lit('],"end":'), end.cast("string"), F.lit("}"))
    parsed = F.from_json(wrapped, f"v array<struct<{fields}>>, end bigint", {"allowSingleQuotes": "false"})
    return F.when((F.size(parsed["v"]) == 1) & (parsed["end"] == end), F.get(parsed["v"], F.lit(0)))
