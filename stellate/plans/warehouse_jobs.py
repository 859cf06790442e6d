"""Warehouse jobs over a folder of feed tables: dimension and fact loads,
full and incremental star refreshes, the nightly job and its restart, and
the generated calendar and time-of-day dimensions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stellate.functions import calendar as cal
from stellate.functions.keys import date_key, fact_key, local_date, time_key
from stellate.operators import warehouse as wh
from stellate.operators.constraints import raise_if_any
from stellate.plans.pipeline import LOAD_CLOCK, STAR, Pipeline, Staging, Star
from stellate.plans.staging_jobs import middle_batch
from stellate.sources import feeds as src
from stellate.sources.versions import TableStore
from stellate.specs import DIM_ARTICLE, DIM_CUSTOMER, DIM_STORE, FACT_COLUMNS, FACT_SALE
from stellate.session import run_folder

FACT_OUT = [*FACT_COLUMNS, "created_at", "created_by"]


# --- dimensions ---------------------------------------------------------

def _one_dimension(spark: SparkSession, root: str, which: str, now: datetime) -> tuple[Pipeline, DataFrame]:
    pipe = Pipeline(spark, root)
    staged = {"customer": pipe.stage_customers, "article": pipe.stage_articles, "store": pipe.stage_stores}[which]()
    spec, loader = {
        "customer": (DIM_CUSTOMER, wh.load_dim_customer),
        "article": (DIM_ARTICLE, wh.load_dim_article),
        "store": (DIM_STORE, wh.load_dim_store),
    }[which]
    dim = pipe.materialise(spec.name, lambda: loader(None, staged, now))
    checks = wh.dimension_checks(spec, dim)
    raise_if_any(checks["nk_unique"], f"{spec.name} nk unique")
    raise_if_any(checks["not_null"], f"{spec.name} not null")
    # Declared unique attributes (customer names, store names) are reported
    # as a table of their own, not enforced.
    for rule, violations in checks.items():
        if rule.startswith("unique_"):
            pipe.materialise(f"{spec.name}_{rule}_violations", lambda: violations)
    pipe.store.publish(spec.name, {spec.name: pipe.written[spec.name]})
    return pipe, dim.select(*spec.names)


def load_dim_customer(spark: SparkSession, root: str, now: datetime = LOAD_CLOCK) -> DataFrame:
    """Type 1 customer dimension loaded from staging into an empty table."""
    return _one_dimension(spark, root, "customer", now)[1]


def load_dim_article(spark: SparkSession, root: str, now: datetime = LOAD_CLOCK) -> DataFrame:
    """Type 1 article dimension loaded from staging into an empty table."""
    return _one_dimension(spark, root, "article", now)[1]


def load_dim_store(spark: SparkSession, root: str, now: datetime = LOAD_CLOCK) -> DataFrame:
    """Type 1 store dimension loaded from staging into an empty table."""
    return _one_dimension(spark, root, "store", now)[1]


# --- fact -----------------------------------------------------------------

def fact_from_feeds(
    spark: SparkSession, root: str, now: datetime = LOAD_CLOCK, key_mode: str = "natural", keep_grain: bool = False,
) -> tuple[Pipeline, Staging, DataFrame]:
    """Stage the feeds, load the three dimensions and the fact (unpublished)."""
    pipe = Pipeline(spark, root)
    staging = pipe.stage(master_ids=key_mode == "id", numbers=key_mode == "natural")
    dims = pipe.load_dimensions(staging, now)
    # Sales without a date cannot be keyed; they are reported, not loaded.
    pipe.materialise("fact_sale_null_dates", lambda: wh.null_date_sales(staging.sales))
    fact = pipe.load_fact(staging, dims, now, key_mode=key_mode, keep_grain=keep_grain)
    return pipe, staging, fact


def load_fact_sale(spark: SparkSession, root: str, now: datetime = LOAD_CLOCK) -> DataFrame:
    """Sale fact from staging and the three dimensions, matched by natural key."""
    pipe, _, fact = fact_from_feeds(spark, root, now, keep_grain=True)
    grain = pipe.store.read("sale_grain", pipe.written["sale_grain"])
    pipe.materialise("fact_sale_key_collisions", lambda: wh.fact_key_collisions(grain))
    pipe.store.publish("fact_sale", {"fact_sale": pipe.written["fact_sale"]})
    return fact.select(*FACT_OUT)


def pipe_dims(pipe: Pipeline) -> tuple[DataFrame, DataFrame, DataFrame]:
    return tuple(pipe.store.read(n, pipe.written[n]) for n in ("dim_customer", "dim_article", "dim_store"))


def load_fact_sale_by_staging_id(spark: SparkSession, root: str, now: datetime = LOAD_CLOCK) -> DataFrame:
    """Sale fact matching staging ids to dimension ids directly."""
    _, _, fact = fact_from_feeds(spark, root, now, key_mode="id")
    return fact.select(*FACT_COLUMNS)


def fact_key_collisions(spark: SparkSession, root: str, now: datetime = LOAD_CLOCK) -> DataFrame:
    """Grain keys shared by several staged sales, with the sale that wins."""
    pipe = Pipeline(spark, root)
    staging = pipe.stage()
    grain = pipe.grain(staging, pipe.load_dimensions(staging, now))
    return wh.fact_key_collisions(grain).select("nk", "sales", "min_sale_nk", "max_sale_nk", "winner_sale_nk")


# --- star refreshes -----------------------------------------------------

def load_star(spark: SparkSession, root: str, now: datetime = LOAD_CLOCK) -> DataFrame:
    """Full refresh; returns the row count of each published table."""
    pipe = Pipeline(spark, root)
    star = pipe.load_star(pipe.stage(master_ids=False), now)
    return star_counts(spark, pipe.store, "star")


def star_counts(spark: SparkSession, store: TableStore, manifest: str) -> DataFrame:
    tables = store.published(manifest)
    rows = [(name, store.read(name, tables[name]).count()) for name in STAR]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


class NightlyJob:
    """The nightly job as a list of restartable steps.

    A night upserts onto the star that the last one published.  Each step
    writes a complete table version and records it for its run, which is named
    by its clock, feeds and last delivery batch; the same run started again continues after
    the last recorded version, any other run begins anew.  Tables are published together
    at the end, after every check passed.  ``max_batch`` leaves out what was delivered later.
    """

    RUN = "nightly_run"
    STEPS = ("stage_customer", "stage_article", "stage_store", "stage_sale", "quarantine",
             "dim_customer", "dim_article", "dim_store", "fact_sale", "publish")

    def __init__(self, spark: SparkSession, feeds_root: str, store: TableStore, now: datetime, max_batch: int | None = None):
        self.spark, self.feeds_root, self.store, self.now, self.max_batch = spark, feeds_root, store, now, max_batch

    def run(self, stop_after: str | None = None) -> DataFrame | None:
        name = {"_clock": self.now.isoformat(), "_feeds": self.feeds_root, "_batch": self.max_batch}
        last = self.store.published(self.RUN) or {}
        unfinished = not last.get("_finished") and all(last.get(k) == v for k, v in name.items())

        def record(versions: dict[str, int], finished: bool = False) -> None:
            self.store.publish(self.RUN, {**name, "_versions": versions, "_finished": finished})

        pipe = Pipeline(
            self.spark, self.feeds_root, store=self.store, max_batch=self.max_batch,
            run=last["_versions"] if unfinished and last else {}, record=record)
        current = pipe.published_star()
        steps = iter(self.STEPS)

        def done(step: str) -> bool:
            assert next(steps) == step
            return step == stop_after

        customers = pipe.stage_customers()
        if done("stage_customer"):
            return None
        articles = pipe.stage_articles()
        if done("stage_article"):
            return None
        stores = pipe.stage_stores()
        if done("stage_store"):
            return None
        staging, _ = pipe.stage_with_quarantine()
        if done("stage_sale") or done("quarantine"):
            return None
        dims = []
        for spec, loader, staged in (
            (DIM_CUSTOMER, wh.load_dim_customer, customers),
            (DIM_ARTICLE, wh.load_dim_article, articles),
            (DIM_STORE, wh.load_dim_store, stores),
        ):
            before = getattr(current, spec.name) if current else None
            dim = pipe.materialise(spec.name, lambda: loader(before, staged, self.now))
            checks = wh.dimension_checks(spec, dim)
            raise_if_any(checks["nk_unique"], f"{spec.name} nk unique")
            raise_if_any(checks["not_null"], f"{spec.name} not null")
            dims.append(dim)
            if done(spec.name):
                return None
        fact = pipe.load_fact(staging, tuple(dims), self.now, current.fact_sale if current else None, keep_grain=True)
        if done("fact_sale"):
            return None
        self.store.publish("star", {table: pipe.written[table] for table in STAR})
        record(pipe.run, finished=True)
        done("publish")
        return fact


def nightly_warehouse_load(spark: SparkSession, root: str, now: datetime = LOAD_CLOCK) -> DataFrame:
    """Feeds to staging (with quarantine) to the published star; returns the fact."""
    store = TableStore(spark, run_folder(spark, "nightly"))
    fact = NightlyJob(spark, root, store, now).run()
    return fact.select(*FACT_OUT)


# The nights of a load in three parts: the highest delivery batch and the clock of each.
NIGHTS = (
    (914, datetime(2005, 12, 31, 23, 59, tzinfo=timezone.utc)),
    (2010, datetime(2008, 12, 31, 23, 59, tzinfo=timezone.utc)),
    (None, LOAD_CLOCK),
)


def nightly_load_successive_nights(
    spark: SparkSession, root: str, nights: Sequence[tuple[int | None, datetime]] = NIGHTS,
) -> DataFrame:
    """The nightly job run night after night on one warehouse; returns the fact after the last night.

    Each night stages what has been delivered up to its batch and upserts it onto the star
    that the night before published, so ids stay and nothing is deleted.
    """
    store = TableStore(spark, run_folder(spark, "nightly"))
    for batch, now in nights:
        fact = NightlyJob(spark, root, store, now, batch).run()
    return fact.select(*FACT_OUT)


def resume_nightly_load(spark: SparkSession, root: str, now: datetime = LOAD_CLOCK, stop_after: str = "dim_article") -> DataFrame:
    """The nightly job stopped after ``stop_after`` and then restarted."""
    store = TableStore(spark, run_folder(spark, "nightly"))
    NightlyJob(spark, root, store, now).run(stop_after=stop_after)
    fact = NightlyJob(spark, root, store, now).run()
    return fact.select(*FACT_OUT)


def reload_star_next_day(
    spark: SparkSession, root: str, now1: datetime = LOAD_CLOCK, now2: datetime = LOAD_CLOCK + timedelta(days=1)
) -> DataFrame:
    """Load the star twice from the same staging; compare the second load
    with the first row by row (by table and id)."""
    pipe = Pipeline(spark, root)
    staging = pipe.stage()
    first = pipe.load_star(staging, now1, manifest="star")
    second = pipe.load_star(staging, now2, current=first, manifest="star")
    parts = []
    for name, a, b in zip(STAR, [first.dim_customer, first.dim_article, first.dim_store, first.fact_sale],
                          [second.dim_customer, second.dim_article, second.dim_store, second.fact_sale]):
        cols = [c for c in b.columns if c not in ("id", "created_at")]
        joined = b.alias("b").join(a.alias("a"), "id", "left")
        same = F.lit(True)
        for c in cols:
            same = same & F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}"))
        parts.append(joined.select(
            F.lit(name).alias("table_name"), F.col("id"), F.col("b.nk").cast("string").alias("nk_text"),
            F.coalesce(same & F.col("a.nk").isNotNull(), F.lit(False)).alias("same_as_first"),
            F.col("b.created_at").alias("created_at"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def incremental_star_load(spark: SparkSession, root: str, batch: int | None = None, now: datetime = LOAD_CLOCK) -> DataFrame:
    """The fact after the star was brought from the state after batch B-1 to batch B.

    Earlier batches are staged once; only what batch B changed is loaded onto the star.
    """
    if batch is None:
        batch = middle_batch(src.read_feed(spark, root, "sale_feed"))
    earlier = Pipeline(spark, root, max_batch=batch - 1)
    before = earlier.stage()
    star = earlier.load_star(before, now)
    pipe = Pipeline(spark, root, store=earlier.store, max_batch=batch)
    after = pipe.stage_batch(before)
    return pipe.load_star(pipe.changed(before, after), now, current=star).fact_sale.select(*FACT_COLUMNS)


def stale_fact_rows(spark: SparkSession, root: str, batch: int | None = None) -> DataFrame:
    """Old fact keys no longer produced because their sale moved.

    Such a key has lost all its sales, so only the keys of sales that the batch writes are looked at.
    """
    if batch is None:
        batch = middle_batch(src.read_feed(spark, root, "sale_feed"))
    earlier = Pipeline(spark, root, max_batch=batch - 1)
    before = earlier.stage()
    after = Pipeline(spark, root, store=earlier.store, max_batch=batch).stage_batch(before)

    def keyed(sales: DataFrame) -> DataFrame:  # dimension ids equal staging ids
        return sales.select("id", F.col("nk").alias("sale_nk"), fact_key("id_customer", "id_article", "id_store", "sale_date").alias("nk"))

    written = src.read_feed(spark, root, "sale_feed").where(F.col("batch_no") == batch).select("nk").distinct()
    old = keyed(before.sales.join(written, "nk", "left_semi")).groupBy("nk").agg(F.max_by("sale_nk", "id").alias("sale_nk"))
    new = keyed(after.sales)
    moved = new.select("sale_nk", F.col("nk").alias("new_nk"))
    return old.join(new, "nk", "left_anti").join(moved, "sale_nk").where("new_nk != nk").select("nk", "sale_nk", "new_nk")


def dimension_change_summary(spark: SparkSession, root: str, batch: int | None = None, now: datetime = LOAD_CLOCK) -> DataFrame:
    """What each dimension upsert of one delivery batch did per key."""
    if batch is None:
        shopper, product, outlet = (
            src.read_feed(spark, root, name).select("batch_no") for name in ("shopper_feed", "product_feed", "outlet_feed"))
        batch = middle_batch(shopper.unionAll(product).unionAll(outlet))
    store = TableStore(spark, run_folder(spark, "changes"))
    before_pipe = Pipeline(spark, root, store=store, max_batch=batch - 1)
    customers, stores, articles = before_pipe.masters()
    old = before_pipe.load_dimensions(Staging(customers, articles, stores), now)
    after_pipe = Pipeline(spark, root, store=store, max_batch=batch)
    before = Staging(customers, articles, stores)
    after = after_pipe.stage_batch(before)
    new_dims = after_pipe.load_dimensions(after_pipe.changed(before, after), now, Star(*old, None))
    parts = []
    for name, staged, prev, new, copied in (
        ("customer", after.customers, old[0], new_dims[0], ["first_name", "last_name"]),
        ("article", after.articles, old[1], new_dims[1], ["name", "description"]),
        ("store", after.stores, old[2], new_dims[2], ["name"]),
    ):
        staged_keys = staged.select(F.col("nk_number").alias("nk"), F.lit(True).alias("_staged"))
        j = new.alias("n").join(prev.alias("o"), "nk", "left").join(staged_keys, "nk", "left")
        differs = F.lit(False)
        for c in copied:
            differs = differs | ~F.col(f"n.{c}").eqNullSafe(F.col(f"o.{c}"))
        change = (
            F.when(F.col("o.id").isNull(), "inserted")
            .when(F.col("_staged").isNull(), "kept")
            .when(differs, "updated")
            .otherwise("unchanged")
        )
        parts.append(j.select(F.lit(name).alias("dimension"), F.col("nk"), change.alias("change")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# --- generated dimensions -------------------------------------------------

def _sale_date_span(df: DataFrame) -> tuple[date | None, date | None]:
    lo, hi = df.where(F.col("sale_date").isNotNull()).agg(
        F.min(local_date("sale_date")), F.max(local_date("sale_date"))
    ).first()
    return lo, hi


def build_dim_date(spark: SparkSession, root: str) -> DataFrame:
    """Calendar over 2000-01-01..2009-12-31 widened to every sale date."""
    lo, hi = _sale_date_span(src.read_feed(spark, root, "sale_feed"))
    start = min(d for d in (cal.DEFAULT_START, lo) if d is not None)
    end = max(d for d in (cal.DEFAULT_END, hi) if d is not None)
    store = TableStore(spark, run_folder(spark, "calendar"))
    version = store.write(cal.dim_date(spark, start, end), "dim_date")
    return store.read("dim_date", version).orderBy("id")


def build_dim_time(spark: SparkSession, root: str) -> DataFrame:
    """Time-of-day dimension; fails if a sale minute has no row."""
    store = TableStore(spark, run_folder(spark, "calendar"))
    version = store.write(cal.dim_time(spark), "dim_time")
    dim = store.read("dim_time", version)
    minutes = (
        src.read_feed(spark, root, "sale_feed").where(F.col("sale_date").isNotNull())
        .select(time_key("sale_date").alias("t")).distinct()
    )
    uncovered = minutes.join(F.broadcast(dim.select(F.col("id").cast("int").alias("t"))), "t", "left_anti")
    raise_if_any(uncovered, "time dimension covers every sale minute")
    return dim.orderBy("id")


def dim_date_for_sales_span(spark: SparkSession, root: str) -> DataFrame:
    """Calendar over exactly the days the staged sales cover."""
    staged = Pipeline(spark, root).stage().sales
    lo, hi = _sale_date_span(staged)
    if lo is None:
        return cal.dim_date(spark, date(2000, 1, 2), date(2000, 1, 1)).select(*SPAN_COLUMNS)
    return cal.dim_date(spark, lo, hi).select(*SPAN_COLUMNS)


SPAN_COLUMNS = ["id", "year", "month", "weekdayname", "yearcalendarweek", "period", "monthend"]


def sale_keys_in_zone(spark: SparkSession, root: str, zone: str = "Europe/Berlin") -> DataFrame:
    """Date and time keys of each staged sale in UTC and in ``zone``."""
    staged = Pipeline(spark, root).stage().sales.where(F.col("sale_date").isNotNull())
    return staged.select(
        "nk",
        date_key("sale_date").alias("utc_date_key"),
        time_key("sale_date").alias("utc_time_key"),
        date_key("sale_date", zone).alias("local_date_key"),
        time_key("sale_date", zone).alias("local_time_key"),
    )
