"""The warehouse pipeline: feeds -> staging -> dimensions -> fact.

Every intermediate table is written as a new version to a ``TableStore`` and
read back.  That cuts lineage (a lost executor recomputes from the written
files, never from the feeds), gives later steps exact row counts from file
metadata for their broadcast decisions, and lets a restarted run reuse the
tables an earlier attempt completed.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stellate.operators import staging as stg
from stellate.operators import warehouse as wh
from stellate.operators.constraints import raise_if_any, require_unique
from stellate.session import cut_plan, run_folder
from stellate.sources.feeds import read_feed
from stellate.sources.versions import TableStore
from stellate.specs import DIM_ARTICLE, DIM_CUSTOMER, DIM_STORE

# Default load clock: the nightly job's 23:59 run after the last feed day.
LOAD_CLOCK = datetime(2010, 12, 31, 23, 59, 0, tzinfo=timezone.utc)

FEEDS = ("shopper_feed", "product_feed", "outlet_feed", "sale_feed")
STAGING = ("stage_customer", "stage_article", "stage_store", "stage_sale")
STAR = ("dim_customer", "dim_article", "dim_store", "fact_sale")
ERASED = "erased_customer"  # customers that loads leave out


@dataclass
class Staging:
    customers: DataFrame
    articles: DataFrame
    stores: DataFrame
    sales: DataFrame | None = None  # dimensions need none


@dataclass
class Star:
    dim_customer: DataFrame
    dim_article: DataFrame
    dim_store: DataFrame
    fact_sale: DataFrame


class Pipeline:
    """One warehouse, its feeds and its table store.

    ``max_batch`` restricts every feed to ``batch_no <= max_batch`` (the
    filter reaches the parquet scan).  ``run`` holds the table
    versions that an unfinished run has written: ``materialise`` takes these
    instead of writing again, which is how an interrupted run resumes, and
    reports new ones to ``record``.
    """

    def __init__(
        self,
        spark: SparkSession,
        feeds_root: str,
        store: TableStore | None = None,
        max_batch: int | None = None,
        run: dict[str, int] | None = None,
        record: Callable[[dict[str, int]], None] | None = None,
    ):
        self.spark = spark
        self.feeds_root = feeds_root
        self.store = store or TableStore(spark, run_folder(spark, "warehouse"))
        self.max_batch = max_batch
        self.run, self.record = run, record
        self.written: dict[str, int] = {}

    # -- inputs ----------------------------------------------------------
    def feed(self, name: str) -> DataFrame:
        df = read_feed(self.spark, self.feeds_root, name)
        if self.max_batch is not None:
            df = df.where(F.col("batch_no") <= F.lit(self.max_batch))
        if name == "shopper_feed" and (erased := self.erased()) is not None:
            df = df.join(erased, "nk_number", "left_anti")
        return df

    def erased(self) -> DataFrame | None:
        """Number and first delivery batch of the customers that were erased from this warehouse."""
        tables = self.store.published(ERASED)
        return self.store.read(ERASED, tables[ERASED]) if tables else None

    def materialise(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Write what ``compute`` returns as the next version of ``name`` and read it back.

        ``compute`` is not called if the run has written the table already.
        """
        if self.run is not None and name in self.run:
            version = self.run[name]
        else:
            version = self.store.write(compute(), name)
            if self.run is not None:
                self.run[name] = version
                self.record(self.run)
        self.written[name] = version
        return self.store.read(name, version)

    # -- staging ---------------------------------------------------------
    def stage_customers(self) -> DataFrame:
        return self.materialise("stage_customer", lambda: stg.stage_customers(self.feed("shopper_feed")))

    def stage_articles(self) -> DataFrame:
        return self.materialise("stage_article", lambda: stg.stage_articles(self.feed("product_feed")))

    def stage_stores(self) -> DataFrame:
        return self.materialise("stage_store", lambda: stg.stage_stores(self.feed("outlet_feed")))

    def masters(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        return self.stage_customers(), self.stage_stores(), self.stage_articles()

    def resolved_sales(self, customers: DataFrame, stores: DataFrame, articles: DataFrame) -> DataFrame:
        """Sale writes with the staging ids of what they name.

        Those of erased customers count as writes of customer 0, without a number.  So they still replace earlier
        writes of their sale, but no dimension row matches them, and the fact keeps what it has.

        No later step needs the time a write was received, so it is left out.
        """
        writes = self.feed("sale_feed").drop("received_at")
        erased = self.erased()
        if erased is None:
            return stg.resolve_sale_writes(writes, customers, stores, articles)
        known = customers.select("id", "nk_number", "first_batch").unionByName(erased.withColumn("id", F.lit(0).cast("long")))
        resolved = stg.resolve_sale_writes(writes, known, stores, articles)
        return resolved.withColumn("customer_number", F.when(F.col("id_customer").eqNullSafe(0), None).otherwise(F.col("customer_number")))

    def stage(self, master_ids: bool = True, numbers: bool = True) -> Staging:
        """All staging tables; ``master_ids`` and ``numbers`` as for ``place_sales``."""
        customers, stores, articles = self.masters()
        resolved = self.resolved_sales(customers, stores, articles)
        sales = self.materialise("stage_sale", lambda: stg.place_sales(resolved, master_ids, numbers))
        return Staging(customers, articles, stores, sales)

    # -- one delivery batch ----------------------------------------------
    def _named(self, feed: str, key: str) -> DataFrame:
        """The keys that the last batch writes."""
        return self.feed(feed).where(F.col("batch_no") == self.max_batch).select(key).distinct()

    def _writes(self, feed: str, key: str) -> DataFrame:
        """All writes so far of these keys; the earlier ones decide which write is the last."""
        return self.feed(feed).join(self._named(feed, key), key, "left_semi")

    def stage_batch(self, before: Staging) -> Staging:
        """Staging after batch ``max_batch``, from staging after the batches before it.

        Only keys that the batch writes are worked out anew.  The result equals ``stage``.
        """
        def master(name: str, table: DataFrame, rules: stg.MasterRules) -> DataFrame:
            return self.materialise(name, lambda: stg.stage_master_increment(table, self._writes(rules.feed, "nk_number"), rules))

        customers = master("stage_customer", before.customers, stg.CUSTOMER_RULES)
        articles = master("stage_article", before.articles, stg.ARTICLE_RULES)
        stores = master("stage_store", before.stores, stg.STORE_RULES)
        if before.sales is None:
            return Staging(customers, articles, stores)
        sales = self.materialise("stage_sale", lambda: stg.stage_sales_increment(
            before.sales, stg.resolve_sale_writes(self._writes("sale_feed", "nk"), customers, stores, articles)))
        return Staging(customers, articles, stores, sales)

    def changed(self, before: Staging, after: Staging) -> Staging:
        """The staged rows of ``after`` that can change the star once batch ``max_batch`` is staged.

        These are the customers, articles and stores that the batch writes, and all sales whose fact key
        a sale of the batch has now or had before: one of them may hold the key from now on.
        """
        customers, articles, stores = (
            table.join(self._named(rules.feed, "nk_number"), "nk_number", "left_semi")
            for table, rules in (
                (after.customers, stg.CUSTOMER_RULES), (after.articles, stg.ARTICLE_RULES), (after.stores, stg.STORE_RULES)))
        if after.sales is None:
            return Staging(customers, articles, stores)
        named = self._named("sale_feed", "nk")
        parts = wh.key_parts()
        sales = before.sales.unionByName(after.sales).join(named, "nk", "left_semi")
        keys = cut_plan(sales.select(*[part.alias(f"_{name}") for name, part in parts.items()]).distinct(), "keys")
        sales = after.sales.join(keys, [part == F.col(f"_{name}") for name, part in parts.items()], "left_semi")
        return Staging(customers, articles, stores, sales)

    def stage_with_quarantine(self) -> tuple[Staging, DataFrame]:
        """Staging plus the quarantine table of every rejected feed row.

        Resolved sale writes feed both the staging and the quarantine, so
        they are written once and read twice.
        """
        customers, stores, articles = self.masters()
        resolved = self.materialise("resolved_sale_writes", lambda: self.resolved_sales(customers, stores, articles))
        sales = self.materialise("stage_sale", lambda: stg.place_sales(resolved))
        return Staging(customers, articles, stores, sales), self.quarantine(resolved)

    def quarantine(self, resolved: DataFrame) -> DataFrame:
        """Every rejected row of the four feeds, given the resolved sale writes."""
        return self.materialise("quarantine", lambda: (
            stg.quarantine_master(self.feed("shopper_feed"), stg.CUSTOMER_RULES)
            .unionByName(stg.quarantine_master(self.feed("product_feed"), stg.ARTICLE_RULES))
            .unionByName(stg.quarantine_master(self.feed("outlet_feed"), stg.STORE_RULES))
            .unionByName(stg.quarantine_sales(resolved))))

    # -- warehouse -------------------------------------------------------
    def load_dimensions(self, staging: Staging, now: datetime, current: Star | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Load and check the three dimensions (written, not yet published)."""
        dims = []
        for spec, loader, stage_df, cur in (
            (DIM_CUSTOMER, wh.load_dim_customer, staging.customers, current.dim_customer if current else None),
            (DIM_ARTICLE, wh.load_dim_article, staging.articles, current.dim_article if current else None),
            (DIM_STORE, wh.load_dim_store, staging.stores, current.dim_store if current else None),
        ):
            dim = self.materialise(spec.name, lambda: loader(cur, stage_df, now))
            checks = wh.dimension_checks(spec, dim)
            raise_if_any(checks["nk_unique"], f"{spec.name} nk unique")
            raise_if_any(checks["not_null"], f"{spec.name} not null")
            dims.append(dim)
        return dims[0], dims[1], dims[2]

    def grain(self, staging: Staging, dims: tuple[DataFrame, DataFrame, DataFrame], key_mode: str = "natural") -> DataFrame:
        """Staged sales joined to the dimensions with their grain keys, as a written table."""
        name = "sale_grain" if key_mode == "natural" else f"sale_grain_{key_mode}"
        return self.materialise(name, lambda: wh.sale_grain(staging.sales, *dims, key_mode=key_mode, grouped=False))

    def load_fact(
        self, staging: Staging, dims: tuple[DataFrame, DataFrame, DataFrame], now: datetime,
        current: DataFrame | None = None, key_mode: str = "natural", keep_grain: bool = False,
    ) -> DataFrame:
        """Load and check the fact.  It reads the sale grain once, so this is only written if ``keep_grain`` asks for it."""
        grain = self.grain(staging, dims, key_mode) if keep_grain else wh.sale_grain(
            staging.sales, *dims, key_mode=key_mode, keep_place=True)
        fact = self.materialise("fact_sale", lambda: wh.load_fact_from_grain(current, grain, now))
        require_unique(fact, ["nk"], "fact_sale")
        return fact

    def load_star(self, staging: Staging, now: datetime, current: Star | None = None, manifest: str = "star") -> Star:
        """Dimensions first, then the fact against the refreshed dimensions;
        all four versions are published together only after every check."""
        dims = self.load_dimensions(staging, now, current)
        fact = self.load_fact(staging, dims, now, current.fact_sale if current else None)
        self.store.publish(manifest, {name: self.written[name] for name in STAR})
        return Star(dims[0], dims[1], dims[2], fact)

    def published_star(self, manifest: str = "star") -> Star | None:
        tables = self.store.published(manifest)
        if not tables:
            return None
        return Star(*[self.store.read(n, tables[n]) for n in STAR])
