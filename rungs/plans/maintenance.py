"""Jobs that keep the warehouse's own tables in order, as functions of
``(spark, root)``: mended staging names, catalog updates, and fact tables
published in one commit each."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from rungs.operators.catalog_updates import judged_sheet, updated_catalog
from rungs.operators.loads import StagedLoads, expertise_requests, valid_loads
from rungs.operators.names import name_repairs, with_repaired_names
from rungs.plans import warehouse as wh
from rungs.plans.warehouse_runs import SCHEMAS, TABLE_NAMES, load_run
from rungs.plans.workbook import quarantined_cells, typed_sheet
from rungs.plans.workbook_runs import log_rejected
from rungs.schemas import CAPABILITY_CATALOG, TABLES
from rungs.session import checked_broadcast, new_run_dir, stored
from rungs.sources.commits import CommittedTables
from rungs.sources.tables import Tables, read_table
from rungs.sources.workbooks import RatingWorkbooks

#: First period of a new catalog sheet, and the last one of the catalog before it.
NEW_CATALOG_FROM, OLD_CATALOG_TO = 20260630, 20251231

#: Loads that are scored together before they are committed one by one.
LOADS_PER_BATCH = 12


def stage_name_repair(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """All staged capability ratings with misspelt chapter, role and capability
    names mended. The behaviour ratings, mended likewise, and the list of
    replaced names are written under ``target``."""
    t, target = Tables(spark, root), target or new_run_dir(spark, "repaired")
    known = {"chapter": t.chapter_dim.select("description"),
             "role": t.capability_catalog.where("valid_to IS NULL").select("role")}
    repaired = {}
    for name, column, dim in (("behaviour_stage", "behaviour", t.behaviour_dim),
                              ("capability_stage", "capability", t.capability_dim)):
        stage = getattr(t, name)
        repairs = stored(name_repairs(stage, known | {column: dim.select("description")}), "name-repairs")
        repairs.select(F.lit(name).alias("stage"), "*").write.mode("append").parquet(f"{target}/replaced_names")
        repaired[name] = with_repaired_names(stage, repairs)
    repaired["behaviour_stage"].write.parquet(f"{target}/behaviour_stage.parquet")
    return repaired["capability_stage"]


def catalog_update(spark: SparkSession, root: str, target: str | None = None,
                   first_period: int = NEW_CATALOG_FROM, last_period: int = OLD_CATALOG_TO) -> DataFrame:
    """Apply the catalog sheet to the versioned catalog under ``target`` (at
    first the given one) in one commit; returns the whole catalog. Unusable
    sheet rows are written beside it with the reason."""
    t, tables = Tables(spark, root), CommittedTables(spark, target or new_run_dir(spark, "catalog"))
    catalog = tables.read("capability_catalog", CAPABILITY_CATALOG) if tables.commits() else t.capability_catalog
    sheet = judged_sheet(t.sheet_catalog, t.chapter_dim, t.capability_dim)
    set_aside, folder = tables.new_folder("set_aside_rows"), tables.new_folder("capability_catalog")
    sheet.where("reason IS NOT NULL").select(*t.sheet_catalog.columns, "reason").distinct().write.parquet(set_aside)
    requirements = sheet.where("reason IS NULL").withColumn("category", F.col("new_category"))
    updated_catalog(catalog, requirements, first_period, last_period).write.parquet(folder)
    tables.commit({"capability_catalog": {"all": folder}, "set_aside_rows": {"all": set_aside}},
                  {"first_period": first_period})
    return tables.read("capability_catalog", CAPABILITY_CATALOG)


def _by_load(schema: StructType) -> StructType:
    return StructType([*schema.fields, StructField("load_id", LongType())])


def _score_loads(t: Tables, tables: CommittedTables, load_ids: list[int]) -> dict[str, str]:
    """Write the three facts of ``load_ids``, each in folders by load; nothing is committed."""
    wanted = F.col("load_id").isin(load_ids)
    staged = StagedLoads(t.capability_stage.where(wanted), t.behaviour_stage.where(wanted))
    folders = {name: tables.new_folder(TABLE_NAMES[name]) for name in TABLE_NAMES}

    def write(name: str, facts: DataFrame) -> DataFrame:
        facts.select("load_id", *SCHEMAS[name].fieldNames()).write.partitionBy("load_id").parquet(folders[name])
        return t.spark.read.schema(_by_load(SCHEMAS[name])).parquet(folders[name])

    written = write("capability", wh.capability_fact(staged, t.chapter_dim, t.capability_dim))
    domain = wh.domain_levels_from_fact(written, t.chapter_dim, t.capability_dim, t.capability_catalog)
    written = write("behaviour", wh.behaviour_fact(staged, t.chapter_dim, t.capability_dim, t.behaviour_dim,
                                                   t.capability_catalog, domain))
    write("expertise", wh.expertise_levels(written))
    return folders


def publish_requests(t: Tables, tables: CommittedTables, loads_per_batch: int = LOADS_PER_BATCH) -> None:
    """Publish every requested valid load in request order, a commit each that
    replaces the load's period in all three fact tables. Requests already
    committed are skipped, so a stopped run is simply started again."""
    requests = expertise_requests(t.load_requests).select("requested_at", "load_id").distinct().join(
        valid_loads(t.capability_stage, t.behaviour_stage), "load_id").orderBy("requested_at", "load_id")
    done = {(c.reason["requested_at"], c.reason["load_id"]) for c in tables.commits()}
    pending = [r for r in requests.select(F.col("requested_at").cast("string").alias("requested_at"), "load_id",
                                          "period").collect() if (r["requested_at"], r["load_id"]) not in done]
    scored: dict[int, dict[str, str]] = {}
    for k, request in enumerate(pending):
        if request["load_id"] not in scored:
            batch = list(dict.fromkeys(r["load_id"] for r in pending[k:] if r["load_id"] not in scored))
            folders = _score_loads(t, tables, batch[:loads_per_batch])
            scored |= dict.fromkeys(batch[:loads_per_batch], folders)
        load_id = request["load_id"]
        tables.commit({TABLE_NAMES[name]: {str(request["period"]): f"{folder}/load_id={load_id}"}
                       for name, folder in scored[load_id].items()}, request.asDict())


def folder_rows(facts: DataFrame) -> DataFrame:
    """(folder, rows): how many rows lie in each folder, named by its last two
    parts. Rows are counted by file, so that paths are cut once a file."""
    files = facts.groupBy(F.col("_metadata.file_path").alias("file")).agg(F.count(F.lit(1)).alias("rows"))
    return files.groupBy(F.regexp_extract("file", "([^/]+/[^/]+)/[^/]+$", 1).alias("folder")).agg(
        F.sum("rows").alias("rows"))


def published_rows(tables: CommittedTables) -> DataFrame:
    """What readers find after each commit: one row per commit and period loaded
    so far, with the load in force and the rows in each fact table."""
    spark, commits = tables.spark, tables.commits()
    short = lambda folder: "/".join(folder.split("/")[-2:])
    found = [(commit.number, int(period), int(folder.rpartition("load_id=")[2]),
              *(short(commit.folders[table][period]) for table in TABLE_NAMES.values()))
             for commit in commits for period, folder in commit.folders[TABLE_NAMES["capability"]].items()]
    rows = spark.createDataFrame(found, "commit_no long, period int, load_id long, " + ", ".join(
        f"{name} string" for name in TABLE_NAMES))
    for name, table in TABLE_NAMES.items():
        folders = sorted({folder for commit in commits for folder in commit.folders[table].values()})
        counts = stored(folder_rows(spark.read.schema(SCHEMAS[name]).parquet(*folders)), "folder-rows").select(
            F.col("folder").alias(name), F.col("rows").alias(f"{name}_rows")) if folders else (
            rows.select(name, F.lit(0).cast("long").alias(f"{name}_rows")).limit(0))
        rows = rows.join(checked_broadcast(counts), name, "left")
    return rows.select("commit_no", "period", "load_id", *(f"{name}_rows" for name in TABLE_NAMES))


def warehouse_atomic_publish(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Publish every requested load to the fact tables under ``target``, one
    commit each, and report what readers find after every commit."""
    tables = CommittedTables(spark, target or new_run_dir(spark, "published"))
    publish_requests(Tables(spark, root), tables)
    return published_rows(tables)


def workbook_warehouse_load(spark: SparkSession, root: str, target: str | None = None,
                            period: int = NEW_CATALOG_FROM, load_id: int = 1) -> DataFrame:
    """Stage the ratings of all workbook files as one load of ``period``, score it
    by the warehouse rules and replace the period in the fact tables under
    ``target``; returns its expertise rows.

    Rows whose level cell is no whole number are written beside the staged ones
    with that cell, and rejected workbooks with the reason.
    """
    t, target = Tables(spark, root), target or new_run_dir(spark, "workbook-load")
    ratings = RatingWorkbooks(t.workbook_files)
    log_rejected(ratings, target)
    set_aside, staged = [ratings.set_aside], {}
    for name, sheet in (("capability_stage", ratings.capabilities), ("behaviour_stage", ratings.behaviours)):
        set_aside.append(quarantined_cells(sheet).withColumn("level_cell", F.col("level").cast("string")).drop("level"))
        given = {"load_id": F.lit(load_id), "period": F.lit(period)}
        rows = typed_sheet(sheet)
        rows.select(*(given.get(f.name, F.col(f.name) if f.name in rows.columns else F.lit(None))
                      .cast(f.dataType).alias(f.name) for f in TABLES[name].fields)).write.parquet(f"{target}/{name}.parquet")
        staged[name] = read_table(spark, target, name)
    reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), set_aside).write.parquet(f"{target}/set_aside_rows")
    return load_run(staged["capability_stage"], staged["behaviour_stage"], t.chapter_dim, t.capability_dim,
                    t.behaviour_dim, t.capability_catalog, target, load_id).select(*wh.EXPERTISE_FACT_COLUMNS)
