"""Declared schemas of the raw tables and a reader that applies them.

Each raw table is a Parquet dataset named ``<table>.parquet`` under one folder.
Reading with the declared schema means no inference pass over the files and a
stable set of columns even when a load adds fields.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


HEADER_COLUMNS = [
    "id", "plan_type", "direction_id", "ns_id", "direction_code", "direction_name", "edu_program_id",
    "edu_program_name", "faculty_id", "faculty_name", "training_period", "university_partner",
    "up_country", "lang", "military_department", "total_intensity", "ognp_id", "ognp_name",
    "selection_year",
]

PRACTICE_COLUMNS = [
    "id", "discipline_code", "title", "year", "authors", "op_leader", "language", "qualification",
    "kind_of_practice", "type_of_practice", "way_of_doing_practice", "format_practice",
    "features_content_and_internship", "features_internship", "additional_reporting_materials",
    "form_of_certification_tools", "passed_great_mark", "passed_good_mark",
    "passed_satisfactorily_mark", "not_passed_mark", "evaluation_tools_current_control",
    "prac_isu_id", "ze_v_sem", "evaluation_tools_v_sem", "number_of_semesters", "practice_base",
    "structural_unit", "editors", "bibliographic_reference", "prerequisites", "outcomes",
]

RAW_SCHEMAS: dict[str, T.StructType] = {
    "work_programs": _schema(
        ("id", _L), ("academic_plan_in_field_of_study", _S), ("wp_in_academic_plan", _S), ("update_ts", _TS)
    ),
    "up_description": _schema(
        *[(c, _L if c == "id" else T.BooleanType() if c == "military_department" else _S) for c in HEADER_COLUMNS],
        ("disciplines_blocks", _S),
        ("fetched_at", _TS),
    ),
    "su_wp": _schema(("fak_id", _L), ("fak_title", _S), ("wp_list", _S)),
    "wp_markup": _schema(
        ("id", _L), ("title", _S), ("discipline_code", _L), ("prerequisites", _S), ("outcomes", _S), ("fetched_at", _TS)
    ),
    "evaluation_tool_pages": _schema(("fetched_at", _TS), ("page", T.IntegerType()), ("body", _S)),
    "online_courses": _schema(("id", _L), ("institution", _S), ("title", _S), ("topic_with_online_course", _S)),
    "up_detail": _schema(
        ("id", _L), ("ap_isu_id", _L), ("on_check", _S), ("laboriousness", T.IntegerType()),
        ("academic_plan_in_field_of_study", _S),
    ),
    "wp_detail": _schema(
        ("id", _L), ("discipline_code", _S), ("title", _S), ("description", _S), ("structural_unit", _S),
        ("prerequisites", _S), ("discipline_sections", _S), ("bibliographic_reference", _S), ("outcomes", _S),
        ("certification_evaluation_tools", _S), ("expertise_status", _S),
    ),
    "disc_by_year": _schema(
        ("id", _L), ("ap_isu_id", _L), ("title", _S), ("work_programs", _S), ("academic_year", _S), ("loaded_at", _TS)
    ),
    "wp_status_log": _schema(
        ("wp_id", _L), ("discipline_code", _S), ("status", _S), ("description", _S), ("captured_at", _TS),
        ("received_at", _TS),
    ),
    "practice": _schema(*[(c, _L if c == "id" else _S) for c in PRACTICE_COLUMNS]),
    "unit_list_fetches": _schema(("fetched_at", _TS), ("fak_id", _L), ("fak_title", _S), ("work_programs", _S)),
}


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(base_dir, name))


class RawTables:
    """Lazy access to the raw tables under one folder: ``raw.work_programs`` and so on."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_SCHEMAS:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)


# The unpaged unit-list document: a top-level JSON array of units, each with its
# disciplines as nested objects.
UNIT_LIST_DOCUMENT = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("work_programs", T.ArrayType(T.StringType())),
    ]
)


def read_document(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read files that each hold one top-level JSON array: one row per array element.

    Nested values declared as ``string`` come back as their JSON text, so they
    can be stored unchanged in staging.
    """
    return spark.read.schema(schema).option("multiLine", True).option("mode", "FAILFAST").json(path)
