"""One run's view of the warehouse: raw tables, staging and detail tables, built on demand.

Staging tables, the dimensions, plans, disciplines and the plan-discipline
bridge are built the first time a job asks for them and
then landed as Parquet in a fresh folder below the cluster's shared
checkpoint folder; every later reader in the run scans that file.  Landing
them once keeps a mart that reads six detail tables from re-deriving their
common staging tables in every branch of its plan, cuts lineage (a lost
executor recomputes from the landed file, not from the raw tables), and gives
the planner real sizes for its join choices.  ``materialize=False`` keeps everything as one
lazy plan, which is handy for inspecting a whole derivation with ``explain``.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from syllabus_lake.plans import detail, staging
from syllabus_lake.session import fresh_location
from syllabus_lake.sources.tables import RawTables


def landed(build: Callable[["Warehouse"], DataFrame]) -> cached_property:
    """A warehouse table property that is built once and landed when the warehouse materializes."""

    def get(self: "Warehouse") -> DataFrame:
        df = build(self)
        if not self.materialize:
            return df
        path = fresh_location(self.spark, f"layer-{build.__name__}")
        df.write.parquet(path)
        return self.spark.read.parquet(path)

    get.__name__ = build.__name__
    get.__doc__ = build.__doc__
    return cached_property(get)


class Warehouse:
    """Staging and detail tables derived from the raw tables under ``base_dir``."""

    def __init__(self, spark: SparkSession, base_dir: str, materialize: bool = True):
        self.spark = spark
        self.raw = RawTables(spark, base_dir)
        self.materialize = materialize

    # staging
    @landed
    def stg_work_programs(self) -> DataFrame:
        return staging.stg_work_programs(self.raw.work_programs).good

    @landed
    def stg_su_wp(self) -> DataFrame:
        return staging.stg_su_wp(self.raw.su_wp).good

    @landed
    def stg_up_description(self) -> DataFrame:
        return staging.stg_up_description(self.raw.up_description)

    @landed
    def stg_wp_markup(self) -> DataFrame:
        return staging.stg_wp_markup(self.raw.wp_markup)

    @landed
    def stg_online_courses(self) -> DataFrame:
        return staging.stg_online_courses(self.raw.online_courses).good

    @landed
    def stg_evaluation_tools(self) -> DataFrame:
        return staging.stg_evaluation_tools(self.raw.evaluation_tool_pages)

    @landed
    def stg_up_detail(self) -> DataFrame:
        return staging.stg_up_detail(self.raw.up_detail).good

    @landed
    def stg_wp_detail(self) -> DataFrame:
        return staging.stg_wp_detail(self.raw.wp_detail).good

    # detail
    @landed
    def directions(self) -> DataFrame:
        return detail.dds_directions(self.stg_up_description).table

    @landed
    def levels(self) -> DataFrame:
        return detail.dds_levels(self.stg_up_description).table

    @landed
    def states(self) -> DataFrame:
        return detail.dds_states(self.stg_work_programs).table

    @landed
    def editors(self) -> DataFrame:
        return detail.dds_editors(self.stg_su_wp).table

    @landed
    def units(self) -> DataFrame:
        return detail.dds_units(self.stg_su_wp, self.stg_up_description).table

    @landed
    def up(self) -> DataFrame:
        return detail.dds_up(self.stg_up_description, self.directions, self.units, self.levels)

    @landed
    def wp(self) -> DataFrame:
        return detail.dds_wp(self.stg_work_programs, self.stg_su_wp, self.states)

    @cached_property
    def wp_editor(self) -> DataFrame:
        return detail.dds_wp_editor(self.stg_su_wp)

    @landed
    def wp_up(self) -> DataFrame:
        return detail.dds_wp_up(self.stg_work_programs)

    @cached_property
    def wp_markup(self) -> DataFrame:
        return detail.dds_wp_markup(self.stg_wp_markup)

    @cached_property
    def online_courses(self) -> DataFrame:
        return detail.dds_online_courses(self.stg_online_courses)

    @cached_property
    def up_status(self) -> DataFrame:
        return detail.dds_up_status(self.stg_up_detail, self.up, self.levels)

    @cached_property
    def every_up_status(self) -> DataFrame:
        """``up_status`` of all plan records, early ones included."""
        return detail.dds_up_status(staging.stg_up_detail(self.raw.up_detail, above=None).good, self.up, self.levels)
