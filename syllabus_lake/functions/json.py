"""JSON text checks and declared payload schemas.

All checks are built-in Column expressions, so they run inside whole-stage
code generation without Python workers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_WS = " \t\r\n"
# A JSON string: no raw control character in it, and every backslash escapes something.
_STRING = r"\"[^\"\\\x00-\x1F]*+(?:\\.[^\"\\\x00-\x1F]*+)*+\""


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def json_kind(col: Column | str) -> Column:
    """'array', 'object' or 'scalar' for text holding exactly one JSON value, else NULL.

    The text is read as the only element of an array, and as the first of two:
    text that closes the array early or holds several values fails one of these.
    The parser is lenient about single quotes and raw control characters,
    so text with any of these must have them where JSON allows them.
    """
    c = _c(col)
    single = (F.json_array_length(F.concat(F.lit("["), c, F.lit("]"))) == 1) & (
        F.json_array_length(F.concat(F.lit("["), c, F.lit(",0]"))) == 2
    )
    lenient = c.rlike(r"['\x00-\x1F]") & F.regexp_replace(c, _STRING, "").rlike(r"[\"'\x00-\x08\x0B\x0C\x0E-\x1F]")
    first = F.substring(F.ltrim(c, F.lit(_WS)), 1, 1)
    kind = F.when(first == "[", F.lit("array")).when(first == "{", F.lit("object")).otherwise(F.lit("scalar"))
    return F.when(single & ~lenient, kind)


def is_json(col: Column | str) -> Column:
    """True when the text is exactly one JSON value (blank edges allowed); NULL text gives False."""
    return F.coalesce(json_kind(col).isNotNull(), F.lit(False))


def is_json_array(col: Column | str) -> Column:
    return F.coalesce(json_kind(col) == "array", F.lit(False))


def is_json_object(col: Column | str) -> Column:
    return F.coalesce(json_kind(col) == "object", F.lit(False))


def to_id(col: Column | str) -> Column:
    """A JSON leaf read as text (``5`` or ``"5"``) turned into a 64-bit id; other text gives NULL."""
    return _c(col).try_cast("bigint")


def parse_array(col: Column | str, element: T.DataType, checked: bool = False) -> Column:
    """Parse a JSON array; text that is not one gives NULL instead of a one-element guess.

    An element of another kind than ``element`` would make the parser give up
    the whole cell; the others are then parsed one by one, without it.
    ``checked=True`` skips the check for cells already validated as NULL or an array.
    """
    c = _c(col)
    parsed = F.from_json(c, T.ArrayType(element))
    if isinstance(element, T.StructType):
        objects = F.filter(F.from_json(c, T.ArrayType(T.StringType())), lambda e: e.startswith("{"))
        parsed = F.coalesce(parsed, F.transform(objects, lambda e: F.from_json(e, element)))
    return parsed if checked else F.when(is_json_array(c), parsed)


def parse_object(col: Column | str, schema: T.StructType, checked: bool = False) -> Column:
    """Parse a JSON object; text that is not one gives NULL.

    ``checked=True`` skips the check for cells already validated as NULL or an object.
    """
    c = _c(col)
    parsed = F.from_json(c, schema)
    return parsed if checked else F.when(is_json_object(c), parsed)


def parse_each(texts: Column | str, element: T.StructType) -> Column:
    """Parse every text of an array as an object; whatever is none has NULL in all fields and spoils no neighbour."""
    return F.transform(texts, lambda e: F.from_json(e, element))


def _strings(*names: str) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


# Payload schemas.  Leaves are read as text and cast afterwards, so quoted and
# bare numbers give the same value.  Nested lists of objects are read as text and
# parsed one by one (``parse_each``): one odd element would void a typed list.
PLAN_LINK = _strings("id", "ap_isu_id", "year")
PLAN_DISCIPLINE = _strings("id", "discipline_code", "title", "description", "status")
EDITOR = _strings("id", "username", "first_name", "last_name", "email", "isu_number")
UNIT_DISCIPLINE = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("discipline_code", T.StringType()),
        T.StructField("editors", T.ArrayType(T.StringType())),
    ]
)
INSTITUTION = _strings("id", "title")
COURSE_TOPIC = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField(
            "discipline_section",
            T.StructType(
                [
                    T.StructField("id", T.StringType()),
                    T.StructField("work_program", _strings("id", "discipline_code")),
                ]
            ),
        ),
    ]
)
TAUGHT_DISCIPLINE = _strings("id", "discipline_code", "title")
STRUCTURAL_UNIT = _strings("id", "title")
TOOL = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("check_point", T.StringType()),
        T.StructField("deadline", T.StringType()),
        T.StructField("semester", T.StringType()),
        T.StructField("min", T.StringType()),
        T.StructField("max", T.StringType()),
        T.StructField("descipline_sections", T.ArrayType(T.StringType())),
        T.StructField("evaluation_criteria", T.StringType()),
        T.StructField("wp_id", T.StringType()),
    ]
)
TOOL_PAGE = T.StructType(
    [
        T.StructField("count", T.StringType()),
        T.StructField("next", T.StringType()),
        T.StructField("previous", T.StringType()),
        T.StructField("results", T.ArrayType(T.StringType())),
    ]
)
