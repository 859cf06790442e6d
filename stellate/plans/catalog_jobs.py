"""Job-catalog jobs over a folder of catalog tables: link and closure
maintenance, listings the job generator needs, integrity checks and the
closure's graph views (reachability, run levels, independent parts).

Parameters that name jobs or steps default to values read from the catalog
itself, so every job runs over whatever catalog it is given.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stellate.operators import graph
from stellate.operators import hierarchy as h
from stellate.operators.release import apply_release
from stellate.session import cut_plan, run_folder
from stellate.sources.feeds import read_catalog
from stellate.sources.versions import TableStore


def _tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    names = ("flow_template", "flow", "flow_step", "flow_link", "step_edge", "flow_schedule")
    return {n: read_catalog(spark, root, n) for n in names}


def _first_values(df: DataFrame, col: str, order: str, n: int) -> list:
    """The ``col`` values of the ``n`` lowest ``order`` rows (a bounded,
    distributed top-n; used only to pick default parameters)."""
    return [r[0] for r in df.orderBy(order).select(col).limit(n).collect()]


def link_flow_steps(
    spark: SparkSession, root: str, dag_ids: Sequence[str] | None = None, step_names: Sequence[str] | None = None,
    conn: str = "dwh_main",
) -> DataFrame:
    """Links of chosen jobs to chosen steps upserted onto the link table."""
    t = _tables(spark, root)
    dag_ids = dag_ids if dag_ids is not None else _first_values(t["flow"], "dag_id", "id", 2)
    if step_names is None:
        flows = t["flow"].where(F.col("dag_id").isin(dag_ids)).select(F.col("id").alias("id_dag"))
        linked = t["flow_link"].join(flows, "id_dag").select(F.col("id_task").alias("id"))
        names = t["flow_step"].join(linked, "id", "left_semi").select("name").unionAll(
            t["flow_step"].orderBy("id").limit(3).select("name"))
        members = t["flow_step"].join(names, "name", "left_semi")
    else:
        members = h.chosen(t["flow_step"], "name", step_names)
    groups = h.chosen(t["flow"], "dag_id", dag_ids)
    out = h.link_members(t["flow_link"], groups, members, conn)
    store = TableStore(spark, run_folder(spark, "catalog"))
    version = store.write(out, "flow_link")
    return store.read("flow_link", version).select("id", "nk", "id_dag", "id_task", "airflow_conn", "config", "active")


def attach_flow_schedule(spark: SparkSession, root: str, rows: Sequence[tuple] | None = None) -> DataFrame:
    """Schedule rows resolved to job ids and upserted by schedule name."""
    t = _tables(spark, root)
    if rows is None:
        flows = _first_values(t["flow"], "dag_id", "id", 2)
        existing = _first_values(t["flow_schedule"], "name", "id", 1)
        rows = [("nightly_load", flows[0], "59 23 * * *"), ("no_such_job_daily", "no_such_job", "0 1 * * *")]
        if existing and len(flows) > 1:
            rows.append((existing[0], flows[1], "15 2 * * *"))
    params = spark.createDataFrame(list(rows), "name string, dag_id string, execute_at string")
    return h.attach_to_group(t["flow_schedule"], params, t["flow"]).select("id", "name", "id_dag", "active", "execute_at")


def deploy_release(spark: SparkSession, root: str, release: dict[str, DataFrame]) -> DataFrame:
    """Released templates, jobs and steps upserted onto the catalog; the three tables
    are published together.  Returns the rows of all three."""
    store = TableStore(spark, run_folder(spark, "catalog"))
    tables = apply_release(_tables(spark, root), release)
    versions = {name: store.write(table, name) for name, table in tables.items()}
    store.publish("catalog", versions)
    parts = [
        store.read_published("catalog", table).select(
            F.lit(entity).alias("entity"), F.col(name).alias("name"), "id",
            id_template.cast("long").alias("id_template"), F.col(detail).alias("detail"), "created_by")
        for table, entity, name, id_template, detail in (
            ("flow_template", "template", "nk", F.lit(None), "template_src"),
            ("flow", "flow", "dag_id", F.col("id_template"), "dag_start_date"),
            ("flow_step", "step", "name", F.col("id_template"), "cmd"),
        )
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def closure_self_rows(spark: SparkSession, root: str, dag_ids: Sequence[str] | None = None) -> DataFrame:
    """Depth-0 self rows added for every link of the chosen jobs."""
    t = _tables(spark, root)
    groups = h.chosen(t["flow"], "dag_id", dag_ids)
    return h.closure_self_rows(t["step_edge"], t["flow_link"], groups, t["flow_step"])


def _busiest_step(t: dict[str, DataFrame]) -> str | None:
    """Name of the step linked into the most jobs (ties: lowest name)."""
    row = (
        t["flow_link"].join(t["flow_step"].select(F.col("id").alias("id_task"), "name"), "id_task")
        .groupBy("name").agg(F.count_distinct("id_dag").alias("n"))
        .orderBy(F.col("n").desc(), F.col("name")).limit(1).collect()
    )
    return row[0]["name"] if row else None


def closure_fan_in(spark: SparkSession, root: str, dag_ids: Sequence[str] | None = None, target_step: str | None = None) -> DataFrame:
    """Every other link of a job made a direct parent of its target link."""
    t = _tables(spark, root)
    target_step = target_step if target_step is not None else _busiest_step(t)
    groups = h.chosen(t["flow"], "dag_id", dag_ids)
    return h.closure_fan_in(t["step_edge"], t["flow_link"], groups, t["flow_step"], target_step or "")


def flow_step_edges(spark: SparkSession, root: str) -> DataFrame:
    """Step dependencies by name, anchored at each job's lowest-id link."""
    t = _tables(spark, root)
    return h.closure_edges(t["step_edge"], t["flow_link"], t["flow"], t["flow_step"], anchored=True)


def flow_step_edges_all(spark: SparkSession, root: str) -> DataFrame:
    """Every non-self step dependency by name, under the parent's job."""
    t = _tables(spark, root)
    return h.closure_edges(t["step_edge"], t["flow_link"], t["flow"], t["flow_step"], anchored=False)


def active_flows(spark: SparkSession, root: str) -> DataFrame:
    """Jobs with an active link, with their template and schedules."""
    t = _tables(spark, root)
    return h.active_groups(t["flow"], t["flow_link"], t["flow_template"], t["flow_schedule"])


def flow_step_listing(spark: SparkSession, root: str) -> DataFrame:
    """Every job's steps with connection, command and step template."""
    t = _tables(spark, root)
    return h.group_members(t["flow_link"], t["flow"], t["flow_step"], t["flow_template"])


def flow_steps_for_flow(spark: SparkSession, root: str, id_dag=None) -> DataFrame:
    """The step listing of one job, chosen by a bound query parameter."""
    listing = flow_step_listing(spark, root)
    if id_dag is None:
        top = listing.groupBy("id_dag").count().orderBy(F.col("count").desc(), "id_dag").limit(1).collect()
        id_dag = top[0]["id_dag"] if top else -1
    return spark.sql(
        "SELECT * FROM {listing} WHERE id_dag = TRY_CAST(:id_dag AS BIGINT)",
        args={"id_dag": id_dag}, listing=listing,
    )


def flow_definitions(spark: SparkSession, root: str) -> DataFrame:
    """Per schedulable job: schedule, sorted step names and sorted edges."""
    t = _tables(spark, root)
    flows = h.active_groups(t["flow"], t["flow_link"], t["flow_template"], t["flow_schedule"])
    steps = h.group_members(t["flow_link"], t["flow"], t["flow_step"], t["flow_template"]).groupBy("id_dag").agg(
        F.sort_array(F.collect_list("task_name")).alias("steps")
    )
    edges = h.closure_edges(t["step_edge"], t["flow_link"], t["flow"], t["flow_step"], anchored=True).groupBy("id_dag").agg(
        F.sort_array(F.collect_list(F.concat("parent_step", F.lit(">>"), "child_step"))).alias("edges")
    )
    empty = F.array().cast("array<string>")
    return flows.join(steps, "id_dag", "left").join(edges, "id_dag", "left").select(
        "id_dag", "dag_id", "schedule_name", "execute_at",
        F.coalesce("steps", empty).alias("steps"), F.coalesce("edges", empty).alias("edges"),
    )


def catalog_integrity_report(spark: SparkSession, root: str) -> DataFrame:
    """Broken references in the job catalog, one row per finding."""
    t = _tables(spark, root)
    return h.integrity_report(t["flow"], t["flow_step"], t["flow_link"], t["step_edge"], t["flow_schedule"], t["flow_template"])


def resolve_template_ids(spark: SparkSession, root: str, name: str | None = None) -> DataFrame:
    """Every job's template id set to the id of the template named ``name``."""
    t = _tables(spark, root)
    if name is None:
        dag_templates = t["flow_template"].where(F.col("type") == "dag")
        picked = _first_values(dag_templates, "nk", "id", 1) or _first_values(t["flow_template"], "nk", "id", 1)
        name = picked[0] if picked else ""
    return h.resolve_template_ids(t["flow"], t["flow_template"], name).select("id", "dag_id", "id_template")


def step_reachability(spark: SparkSession, root: str) -> DataFrame:
    """Complete closure of every job: reachable link pairs at shortest depth
    plus each link's depth-0 self row."""
    t = _tables(spark, root)
    edges = graph.direct_edges(t["step_edge"], t["flow_link"])
    reach = graph.reachable_pairs(edges).where(F.col("parent") != F.col("child"))
    selfs = t["flow_link"].where(F.col("id_dag").isNotNull()).select(
        "id_dag", F.col("id").alias("parent"), F.col("id").alias("child"), F.lit(0).cast("long").alias("depth")
    )
    return reach.select("id_dag", "parent", "child", F.col("depth").cast("long")).unionByName(selfs)


def step_run_levels(spark: SparkSession, root: str) -> DataFrame:
    """Run level of each link; links on or after a cycle have none."""
    t = _tables(spark, root)
    edges = cut_plan(graph.direct_edges(t["step_edge"], t["flow_link"]))
    return graph.run_levels(t["flow_link"], edges)


def rewire_steps(spark: SparkSession, root: str, removed: DataFrame, added: DataFrame) -> DataFrame:
    """The pairs of links whose order changes when step dependencies are removed and added.

    Both tables have ``id_dag``, ``parent`` and ``child``; a dependency in both is there afterwards.  The
    closure is brought up to date from the pairs that change and published as a new version.
    """
    t = _tables(spark, root)
    before = cut_plan(graph.direct_edges(t["step_edge"], t["flow_link"]))
    after = cut_plan(before.join(removed, ["parent", "child"], "left_anti").unionByName(added).distinct())
    store = TableStore(spark, run_folder(spark, "catalog"))
    reach = store.read("step_reach", store.write(graph.reachable_pairs(before), "step_reach"))
    changes = cut_plan(graph.rewired_pairs(reach, before, after))
    updated = reach.join(changes, ["parent", "child"], "left_anti").unionByName(
        changes.where("depth_after IS NOT NULL").select("id_dag", "parent", "child", F.col("depth_after").alias("depth")))
    store.publish("closure", {"step_reach": store.write(updated, "step_reach")})
    return changes.where("parent != child")


def circular_groups(spark: SparkSession, root: str, added: DataFrame | None = None) -> DataFrame:
    """Groups of steps that wait for one another, and how many other steps each blocks.

    ``added`` holds dependencies (``id_dag``, ``parent``, ``child``) to be tried out beside those of the catalog.
    """
    t = _tables(spark, root)
    edges = graph.direct_edges(t["step_edge"], t["flow_link"])
    edges = cut_plan(edges if added is None else edges.unionByName(added).distinct())
    members = graph.cyclic_groups(edges)
    reached = graph.reached_from(members.select(F.col("first_link").alias("source"), "link_id"), edges)
    reached = reached.groupBy(F.col("source").alias("first_link")).agg(F.count(F.lit(1)).alias("_reached"))
    named = members.join(t["flow_link"].select(F.col("id").alias("link_id"), "id_dag", F.col("id_task").alias("_task")), "link_id").join(
        t["flow_step"].select(F.col("id").alias("_task"), "name"), "_task", "left")
    groups = named.groupBy("id_dag", "first_link").agg(F.sort_array(F.collect_list(F.struct("link_id", "name"))).alias("_steps"))
    return groups.join(reached, "first_link").select(
        "id_dag", "first_link", F.col("_steps.link_id").alias("links"), F.col("_steps.name").alias("steps"),
        (F.col("_reached") - F.size("_steps")).alias("blocked"))


def flow_connected_parts(spark: SparkSession, root: str) -> DataFrame:
    """Groups of a job's links connected by dependencies in either direction."""
    t = _tables(spark, root)
    edges = graph.direct_edges(t["step_edge"], t["flow_link"])
    return graph.connected_parts(t["flow_link"], edges)
