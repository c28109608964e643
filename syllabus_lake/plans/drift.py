"""Changes in what the endpoints send: fields that appear, vanish or take another type between fetches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from syllabus_lake.functions import json as J

# JSON types by the first word of a variant's schema.
_TYPES = {"STRING": "string", "BOOLEAN": "boolean", "ARRAY": "array", "OBJECT": "object", "VOID": "null"}


def _elements(cell: str, field: str | None = None) -> Column:
    """The elements of a JSON array, or of the one in a field of an object, as variants.

    A cell with an object that names a field twice is no variant; its elements are then parsed one by one, without that object.
    """
    whole = F.try_variant_get(F.try_parse_json(cell), F.lit(f"$.{field}" if field else "$"), "array<variant>")
    texts = F.from_json(cell, f"{field} array<string>")[field] if field else F.from_json(cell, "array<string>")
    return F.coalesce(whole, F.transform(texts, F.try_parse_json))


def _objects(rows: DataFrame, source: str, elements: Column) -> DataFrame:
    """The elements that are objects, as ``source, fetch_date, object``."""
    every = rows.select(F.lit(source).alias("source"), F.to_date("fetched_at").alias("fetch_date"), F.explode(elements).alias("object"))
    return every.where(F.schema_of_variant("object").startswith("OBJECT"))


def received_objects(tool_pages: DataFrame, unit_lists: DataFrame) -> DataFrame:
    """Every tool, discipline and editor object of the responses, repeats included."""
    tools = _objects(tool_pages.where(J.is_json_object("body")), "tool", _elements("body", "results"))
    disciplines = _objects(unit_lists.where(J.is_json_array("work_programs")), "discipline", _elements("work_programs"))
    people = F.try_variant_get("object", F.lit("$.editors"), "array<variant>")
    editors = _objects(disciplines.withColumnRenamed("fetch_date", "fetched_at"), "editor", people)
    return tools.unionByName(disciplines).unionByName(editors)


def field_types(objects: DataFrame) -> DataFrame:
    """Per source, fetch day, field and JSON type: the ``records`` that have it; the row without a field counts all objects."""
    fields = F.map_entries(F.try_variant_get("object", F.lit("$"), "map<string,variant>"))
    kind = F.regexp_extract(F.schema_of_variant("e.value"), "^[A-Z]+", 0)
    named = F.coalesce(*[F.when(kind == k, F.lit(v)) for k, v in _TYPES.items()], F.when(kind != "", F.lit("number")))
    entries = objects.select("source", "fetch_date", F.explode_outer(F.concat(
        F.array(F.struct(F.lit(None).cast("string").alias("key"), F.lit(None).cast("variant").alias("value"))), F.coalesce(fields, F.array())
    )).alias("e"))
    return entries.groupBy("source", "fetch_date", F.col("e.key").alias("field"), named.alias("json_type")).agg(F.count("*").alias("records"))


def response_field_changes(types: DataFrame) -> DataFrame:
    """Compare every fetch of ``field_types`` with the source's fetch before it.

    One row per field and type of either fetch: ``new``, ``gone``, ``same``, or
    NULL in the source's first fetch.
    """
    in_turn = Window.partitionBy("source").orderBy("fetch_date")  # one row per fetch
    fetches = types.where("field IS NULL").select("source", "fetch_date", F.col("records").alias("objects"), F.lag("fetch_date").over(in_turn).alias("before"))
    found = types.where("field IS NOT NULL")
    now = found.select("*", F.lit(True).alias("here"))
    then = found.join(fetches.select("source", F.col("before").alias("fetch_date"), F.col("fetch_date").alias("next")), ["source", "fetch_date"])
    then = then.select("source", F.col("next").alias("fetch_date"), "field", "json_type", F.lit(0).cast("bigint").alias("records"), F.lit(False).alias("here"))
    both = now.unionByName(then).groupBy("source", "fetch_date", "field", "json_type").agg(
        F.sum("records").alias("records"), F.bool_or("here").alias("here"), F.bool_or(~F.col("here")).alias("there"))
    change = F.when(F.col("before").isNull(), F.lit(None)).when(~F.col("there"), "new").when(~F.col("here"), "gone").otherwise("same")
    return both.join(fetches, ["source", "fetch_date"]).select(
        "source", "fetch_date", "field", "json_type", "objects", "records", change.cast("string").alias("change"))
