"""Scheduled jobs: write whole layers to storage in dependency order.

Each job writes its tables under a root folder and returns a summary with one
row per written table.  A refresh adds a version, which becomes current when it
is complete, so a reader never sees an empty or half-written table; upserts read
the version before.  Jobs can run on one root night after night.
"""

from __future__ import annotations

import datetime as dt
import functools
import itertools
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syllabus_lake.operators import releases
from syllabus_lake.operators.changes import read_merged, write_changes
from syllabus_lake.operators.sinks import current_version, write_append, write_refresh
from syllabus_lake.operators.validate import Checked
from syllabus_lake.plans import detail, history, marts, staging, worklists
from syllabus_lake.sources import responses
from syllabus_lake.sources.tables import HEADER_COLUMNS, RAW_SCHEMAS, RawTables


def _summary(spark: SparkSession, written: dict[str, str]) -> DataFrame:
    parts = [
        spark.read.parquet(path).agg(F.count("*").alias("rows")).select(
            F.lit(name).alias("table_name"), "rows")
        for name, path in written.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _read_or_none(spark: SparkSession, path: str | None) -> DataFrame | None:
    """The table at ``path``, None if no path is given; a table that is named must exist."""
    if not path:
        return None
    current = current_version(spark, path)
    if current is None:
        raise FileNotFoundError(f"there is no table at {path}")
    return spark.read.parquet(current)


def load_checked(spark: SparkSession, root: str, name: str, checked: Checked, append: bool = False) -> DataFrame:
    """Write a validated load to ``root/name`` and what it refused to ``root/quarantine_name``; return the table."""
    write = write_append if append else write_refresh
    write(checked.quarantine, os.path.join(root, f"quarantine_{name}"))
    return spark.read.parquet(write(checked.good, os.path.join(root, name)))


def load_dimension(
    spark: SparkSession, root: str, name: str, build: Callable[[DataFrame | None], detail.Upserted], current: str | None = None
) -> DataFrame:
    """Upsert a dimension and return the new table; keys with several incoming values go to ``root/conflicts_name``.

    ``build`` gets the table at ``current``, or the last version at
    ``root/name`` if there is one, so that rows keep their ids.
    """
    target = os.path.join(root, name)
    before = _read_or_none(spark, current or (target if current_version(spark, target) else None))
    upserted = build(before)
    write_refresh(upserted.conflicts, os.path.join(root, f"conflicts_{name}"))
    return spark.read.parquet(write_refresh(upserted.table, target, upsert=True))


def nightly_staging_refresh(spark: SparkSession, raw: RawTables, root: str) -> DataFrame:
    """Refresh plan records, practice, unit lists, online courses, tools, review state and detail.

    Validated loads write their accepted rows and their quarantine; the tool
    table is upserted from the raw pages.
    """
    written: dict[str, str] = {}
    checked = {
        "work_programs": staging.stg_work_programs(raw.work_programs),
        "practice": staging.stg_practice(raw.practice),
        "su_wp": staging.stg_su_wp(raw.su_wp),
        "online_courses": staging.stg_online_courses(raw.online_courses),
        "up_detail": staging.stg_up_detail(raw.up_detail),
        "wp_detail": staging.stg_wp_detail(raw.wp_detail),
    }
    for name, c in checked.items():
        written[f"stg_{name}"] = write_refresh(c.good, os.path.join(root, f"stg_{name}"))
        written[f"quarantine_{name}"] = write_refresh(c.quarantine, os.path.join(root, f"quarantine_{name}"))
    written["stg_evaluation_tools"] = write_refresh(
        staging.stg_evaluation_tools(raw.evaluation_tool_pages), os.path.join(root, "stg_evaluation_tools")
    )
    return _summary(spark, written)


# Staging tables that endpoints feed: the raw table with their columns, the array that holds
# the records, the column that takes the time of the response, and the load.
ENDPOINTS = {
    "stg_work_programs": ("work_programs", responses.PAGED, "update_ts", staging.stg_work_programs),
    "stg_practice": ("practice", responses.PAGED, None, staging.stg_practice),
    "stg_online_courses": ("online_courses", responses.PAGED, None, staging.stg_online_courses),
    "stg_up_description": ("up_description", responses.KEYED, "fetched_at", staging.stg_up_description),
}


def load_responses(spark: SparkSession, landed: dict[str, DataFrame], root: str) -> DataFrame:
    """Load landed responses, by target in ``ENDPOINTS``, into staging tables under ``root``.

    Refused records go to ``root/quarantine_target`` with a reason.  Plan headers are
    upserted, the other tables refreshed.  Returns per target the records
    unwrapped, the rows of the table and the records refused.
    """
    counts = []
    for target, answers in landed.items():
        table, envelope, stamp, load = ENDPOINTS[target]
        records = spark.read.parquet(write_refresh(responses.unwrap(answers, envelope), os.path.join(root, f"records_{table}")))
        fitted = responses.fit_records(records, RAW_SCHEMAS[table], stamp)
        path = os.path.join(root, target)
        if target == "stg_up_description":
            before = read_merged(spark, path, ["id"])
            rows = spark.read.parquet(write_refresh(load(fitted.good, before), path, upsert=True))
            write_refresh(fitted.quarantine, os.path.join(root, f"quarantine_{target}"))
        else:
            checked = load(fitted.good)
            refused = checked.quarantine.unionByName(fitted.quarantine, allowMissingColumns=True)
            rows = load_checked(spark, root, target, Checked(checked.good, refused))
        refused = spark.read.parquet(current_version(spark, os.path.join(root, f"quarantine_{target}")))
        counts.append((target, records.count(), rows.count(), refused.count()))
    return spark.createDataFrame(counts, "target string, records bigint, staged bigint, quarantined bigint")


def refresh_unit_records(spark: SparkSession, unit_lists: DataFrame, root: str) -> DataFrame:
    """Write the records of all unit-list fetches and refresh the unit staging table from the latest fetch; return the records."""
    records = load_checked(spark, root, "unit_list_records", staging.unit_list_records(unit_lists))
    newest = unit_lists.agg(F.max("fetched_at")).scalar()
    current = records.where(F.col("fetched_at") == newest).select("fak_id", "fak_title", "wp_list")
    write_refresh(current, os.path.join(root, "stg_su_wp"))
    return records


def weekly_header_upsert(spark: SparkSession, requested: DataFrame, headers: DataFrame, root: str) -> dict[str, int]:
    """Upsert one week's plan headers into ``root/stg_up_description`` and count what changed.

    ``requested`` has the distinct plan ids in ``id``; headers of other plans are
    ignored, and of several headers of one plan the last fetched counts.  Only new
    and changed headers are written; the same week again writes nothing.
    """
    target = os.path.join(root, "stg_up_description")
    table = read_merged(spark, target, ["id"])
    if table is None:
        table = spark.createDataFrame([], headers.select(*HEADER_COLUMNS).schema)
    latest = staging.stg_up_description(headers.join(requested, "id", "left_semi"))
    old, new = table.withColumn("_old", F.lit(True)).alias("old"), latest.withColumn("_new", F.lit(True)).alias("new")
    same = F.lit(True)
    for c in HEADER_COLUMNS:
        same = same & F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}"))
    seen = requested.alias("r").join(new, F.col("r.id") == F.col("new.id"), "left").join(old, F.col("r.id") == F.col("old.id"), "left")
    counts = seen.agg(
        F.count("*").alias("requested"),
        F.count_if(F.col("_new") & F.col("_old").isNull()).alias("inserted"),
        F.count_if(F.col("_new") & F.col("_old") & ~same).alias("changed"),
        F.count_if(F.col("_new") & F.col("_old") & same).alias("unchanged"),
        F.count_if(F.col("_new").isNull()).alias("missing"),
    ).first()
    if counts.inserted or counts.changed or current_version(spark, target) is None:
        changed = new.join(old, F.col("new.id") == F.col("old.id"), "left").where(F.col("_old").isNull() | ~same)
        write_changes(changed.select("new.*").drop("_new"), target, ["id"])
    return counts.asDict() | {"table_rows": read_merged(spark, target, ["id"]).count()}


def weekly_plan_headers(spark: SparkSession, raw: RawTables, root: str) -> DataFrame:
    """Run the weekly header job once for each fetch date, oldest first; returns one row of counts per run."""
    ids = worklists.keys_plan_isu(raw.work_programs).select(F.col("ap_isu_id").alias("id"))
    requested = spark.read.parquet(write_refresh(ids.where("id IS NOT NULL").distinct(), os.path.join(root, "requested_plans")))
    dates = [r.d for r in raw.up_description.select(F.to_date("fetched_at").alias("d")).distinct().orderBy("d").collect()]
    runs = []
    for date in dates:
        start = F.lit(date).cast("timestamp_ntz")
        week = raw.up_description.where((F.col("fetched_at") >= start) & (F.col("fetched_at") < F.lit(date + dt.timedelta(days=1)).cast("timestamp_ntz")))
        runs.append({"run_date": date} | weekly_header_upsert(spark, requested, week, root))
    counts = ("requested", "inserted", "changed", "unchanged", "missing", "table_rows")
    return spark.createDataFrame(runs, "run_date date, " + ", ".join(f"{c} bigint" for c in counts))


def nightly_detail_refresh(
    spark: SparkSession, staged: Callable[[str], DataFrame], root: str, current: dict[str, str] | None = None
) -> DataFrame:
    """Rebuild the eleven detail tables from staging in dependency order and release them together.

    ``staged(name)`` returns a staging table.  Upserts start from the release
    under ``root``, or from the locations that ``current`` maps their names to,
    so ids stay stable from run to run.  Until the last table is written, readers
    of the release see the tables of the run before.
    """
    before = releases.current_release(spark, root) | (current or {})
    written: dict[str, str] = {}

    def put(name: str, df: DataFrame) -> DataFrame:
        written[name] = write_refresh(df, os.path.join(root, name), upsert=True)
        return spark.read.parquet(written[name])

    def dimension(name: str, build: Callable[[DataFrame | None], detail.Upserted]) -> DataFrame:
        upserted = build(_read_or_none(spark, before.get(name)))
        write_refresh(upserted.conflicts, os.path.join(root, f"conflicts_{name}"))
        return put(name, upserted.table)

    headers, wps, su = staged("up_description"), staged("work_programs"), staged("su_wp")
    directions = dimension("directions", lambda old: detail.dds_directions(headers, old))
    levels = dimension("levels", lambda old: detail.dds_levels(headers, old))
    dimension("editors", lambda old: detail.dds_editors(su, old))
    states = dimension("states", lambda old: detail.dds_states(wps, old))
    units = dimension("units", lambda old: detail.dds_units(su, headers, old))
    put("up", detail.dds_up(headers, directions, units, levels))
    put("wp", detail.dds_wp(wps, su, states))
    put("wp_editor", detail.dds_wp_editor(su))
    put("wp_up", detail.dds_wp_up(wps))
    put("wp_markup", detail.dds_wp_markup(staged("wp_markup"), _read_or_none(spark, before.get("wp_markup"))))
    put("online_courses", detail.dds_online_courses(staged("online_courses")))
    releases.publish(spark, root, written)
    return _summary(spark, written)


# Dimensions with generated ids, by the column that identifies a row.
NUMBERED = {"directions": "direction_code", "levels": "level_name", "states": "state_name"}


def compare_ids(spark: SparkSession, before: dict[str, str], after: dict[str, str]) -> DataFrame:
    """Each key of the numbered dimensions in release ``after``, with its id there and in ``before`` (NULL if it is new)."""
    parts = []
    for name, key in NUMBERED.items():
        ids = lambda release, column: spark.read.parquet(release[name]).where(F.col(key).isNotNull()).select(F.col(key).alias("natural_key"), F.col("id").alias(column))
        joined = ids(after, "second_id").join(ids(before, "first_id"), "natural_key", "left")
        parts.append(joined.select(F.lit(name).alias("dimension"), "natural_key", "first_id", "second_id"))
    return functools.reduce(DataFrame.unionByName, parts)


def nightly_detail_rerun(spark: SparkSession, nights: list[Callable[[str], DataFrame]], root: str) -> DataFrame:
    """Run the nightly refresh once for each night's staging tables and compare the ids of the last two nights."""
    seen = []
    for staged in nights:
        nightly_detail_refresh(spark, staged, root)
        seen.append(releases.current_release(spark, root))
    return compare_ids(spark, *seen[-2:])


def publish_marts(
    spark: SparkSession, dds: Callable[[str], DataFrame], stg: Callable[[str], DataFrame], raw: RawTables, root: str
) -> DataFrame:
    """Rebuild the four stored marts and release them together in place of their earlier versions."""
    built = {
        "mart_plan_statuses": marts.mart_plan_statuses(dds("up"), dds("levels"), dds("wp_up"), dds("units"), dds("wp"), dds("states")),
        "mart_discipline_statuses": marts.mart_discipline_statuses(dds("wp"), dds("states"), dds("units"), dds("wp_editor")),
        "mart_evaluation_tools": marts.mart_evaluation_tools(
            dds("up"), dds("levels"), dds("wp_up"), dds("wp"), dds("states"), dds("units"), dds("wp_editor"), dds("wp_markup"), stg("evaluation_tools")
        ),
        "mart_disciplines_by_year": marts.mart_disciplines_by_year(raw.disc_by_year, stg("wp_detail")),
    }
    written = {name: write_refresh(df, os.path.join(root, name)) for name, df in built.items()}
    releases.publish(spark, root, written)
    return _summary(spark, written)


# Warehouse names of the detail tables and the stored marts, by their names in a release.
CATALOGUE = {
    "states": "dds.states", "directions": "dds.directions", "levels": "dds.levels", "editors": "dds.editors", "units": "dds.units",
    "up": "dds.up", "wp": "dds.wp", "wp_editor": "dds.wp_editor", "wp_up": "dds.wp_up", "wp_markup": "dds.wp_markup",
    "online_courses": "dds.online_courses", "mart_plan_statuses": "cdm.up_wp_statuses", "mart_discipline_statuses": "cdm.su_wp_statuses",
    "mart_evaluation_tools": "cdm.evaluation_tools", "mart_disciplines_by_year": "cdm.disc_by_year",
}


def detail_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Register the current release's detail tables and marts by name and read each back: ``table_name, columns, rows``."""
    release = releases.current_release(spark, root)
    releases.register(spark, {name: release[table] for table, name in CATALOGUE.items()})
    counts = []
    for name in CATALOGUE.values():
        table = spark.table(name)
        columns = F.array(*[F.lit(c) for c in table.columns]).alias("columns")
        counts.append(table.agg(F.count("*").alias("rows")).select(F.lit(name).alias("table_name"), columns, "rows"))
    return functools.reduce(DataFrame.unionByName, counts)


def markup_refresh_cycle(
    spark: SparkSession,
    dds: Callable[[str], DataFrame],
    current_markup: DataFrame,
    fetch_markup: Callable[[DataFrame], DataFrame],
    root: str,
    status_id: int = 4,
) -> DataFrame:
    """List disciplines with incomplete markup, fetch their markup, upsert staging and detail markup; repeat.

    ``fetch_markup(codes)`` turns a DataFrame of ``discipline_code`` into fetched
    markup rows (id, title, discipline_code, prerequisites, outcomes,
    fetched_at).  Each cycle writes both tables to fresh locations.  The loop ends
    when the work list is empty or no shorter than before: what it holds then
    cannot be completed by fetching.  Returns one summary row per cycle; the
    last one counts the codes that remain and fetches nothing.
    """
    summaries = []
    stg_markup, before = current_markup, None
    for r in itertools.count(1):
        markup = detail.dds_wp_markup(stg_markup)
        codes = worklists.keys_stale_markup(markup, dds("wp_up"), dds("up"), dds("wp"), status_id=status_id)
        codes_path = write_refresh(codes, os.path.join(root, f"cycle_{r}", "work_list"))
        codes = spark.read.parquet(codes_path)
        n = codes.count()
        if not n or before is not None and n >= before:
            summaries.append(spark.read.parquet(codes_path).agg(F.count("*").alias("codes")).select(
                F.lit(r).alias("cycle"), "codes", F.lit(0).cast("bigint").alias("fetched")))
            break
        before = n
        # Landed at once: a second use of the frame would send every request again.
        fetched = spark.read.parquet(write_refresh(fetch_markup(codes), os.path.join(root, f"cycle_{r}", "fetched")))
        stg_path = write_refresh(staging.stg_wp_markup(fetched, stg_markup), os.path.join(root, f"cycle_{r}", "stg_wp_markup"))
        stg_markup = spark.read.parquet(stg_path)
        write_refresh(detail.dds_wp_markup(stg_markup), os.path.join(root, f"cycle_{r}", "dds_wp_markup"))
        summaries.append(
            spark.read.parquet(codes_path).agg(F.count("*").alias("codes")).select(
                F.lit(r).alias("cycle"), "codes", F.lit(fetched.count()).cast("bigint").alias("fetched"))
        )
    out = summaries[0]
    for s in summaries[1:]:
        out = out.unionByName(s)
    return out


def refresh_history(spark: SparkSession, raw: RawTables, root: str) -> DataFrame:
    """Write the discipline-state and plan-header history tables; a rerun on the same input writes the same rows."""
    written = {
        "state_history": write_refresh(history.history_scd2(raw.wp_status_log), os.path.join(root, "state_history")),
        "header_history": write_refresh(history.up_header_history(raw.up_description), os.path.join(root, "header_history")),
    }
    return _summary(spark, written)


def append_taught_year(spark: SparkSession, raw: RawTables, target: str, year: str = "2022/2023") -> DataFrame:
    """Append one academic year's taught disciplines to staging (and bad rows to its quarantine) without clearing."""
    checked = staging.stg_disc_by_year(raw.disc_by_year, year)
    written = {
        "stg_disc_by_year": write_append(checked.good, target),
        "quarantine_disc_by_year": write_append(checked.quarantine, f"{target}_quarantine"),
    }
    return _summary(spark, written)


def append_plan_headers(spark: SparkSession, raw: RawTables, target: str, isu_id: int = 18339) -> DataFrame:
    """Append the full headers of the one-plan work list to staging without clearing it."""
    rows = staging.stg_up_isu(worklists.keys_one_plan(raw.work_programs, isu_id), raw.up_description)
    return _summary(spark, {"stg_up_isu": write_append(rows, target)})
