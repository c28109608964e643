"""From landed endpoint responses to records in a table's declared columns.

Responses are rows of ``fetched_at`` and ``body``.  An endpoint wraps its records in
an array: ``results`` on the pages of a list, ``result`` in the answer for one key.
A body without that array, such as an error message, holds no records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from syllabus_lake.functions import json as J
from syllabus_lake.operators import validate
from syllabus_lake.operators.conform import conform, stamp_load_time
from syllabus_lake.operators.validate import Checked

PAGED, KEYED = "results", "result"


def unwrap(responses: DataFrame, envelope: str) -> DataFrame:
    """Every record of every response as JSON text in ``record``, with its response's ``fetched_at``."""
    body = F.from_json("body", T.StructType([T.StructField(envelope, T.ArrayType(T.StringType()))]))
    return responses.select("fetched_at", F.explode(body[envelope]).alias("record"))


def fit_records(records: DataFrame, schema: T.StructType, stamp: str | None = None) -> Checked:
    """Records in the columns and types of ``schema``; nested values of text columns stay JSON text.

    Missing fields are NULL, unknown ones are dropped.  The column ``stamp`` gets
    the time of the response.  A record without an ``id``, or with a value of
    another type than declared, is refused.
    """
    fields = [f for f in schema if f.name != stamp]
    read = records.withColumn("_r", F.from_json("record", T.StructType([T.StructField(f.name, T.StringType()) for f in fields])))
    checks = [("record is not an object", J.is_json_object("record")), ("id is missing", F.col("_r.id").isNotNull())]
    for f in fields:
        if not isinstance(f.dataType, T.StringType):
            value = F.col("_r")[f.name]
            checks.append((f"{f.name} is not {f.dataType.simpleString()}", value.isNull() | value.try_cast(f.dataType).isNotNull()))
    checked = validate.split(read, checks, ["record"])
    if stamp:
        return Checked(conform(stamp_load_time(checked.good.select("_r.*", "fetched_at"), stamp, F.col("fetched_at")), schema), checked.quarantine)
    return Checked(conform(checked.good.select("_r.*"), schema), checked.quarantine)
