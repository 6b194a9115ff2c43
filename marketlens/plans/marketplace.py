"""The dependency graph of a marketplace's models, starting from its raw tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.concurrency import (
    map_concurrently,
    locked_cached_property,
    run_concurrently,
)
from marketlens.functions.ids import pack_ids, unpack_ids
from marketlens.functions.times import utc_literal
from marketlens.marts import cohorts, customers, rfm, sellers
from marketlens.operators.joins import find_hot_keys, has_no_hot_keys
from marketlens.plans.options import ModelOptions
from marketlens.plans.output import OutputStore
from marketlens.reports import categories, sales, states
from marketlens.session import apply_defaults
from marketlens.sources.raw import RawTables
from marketlens.staging import models as staging
from marketlens.star import dimensions, facts
from marketlens.star.columns import PURCHASED_AT
from marketlens.star.seller_history import SNAPSHOT_SCHEMA, replay_history
from marketlens.storage.files import Location
from marketlens.storage.warehouse import Warehouse

# Models that the daily job registers as views, followed by those it materializes as tables.
STAGING_VIEWS = (
    "stg_customers",
    "stg_sellers",
    "stg_geolocation",
    "stg_orders",
    "stg_order_items",
    "stg_order_payments",
    "stg_order_reviews",
    "stg_products",
)
DIMENSIONS = ("dim_customers", "dim_products", "dim_sellers", "dim_sellers_history")
FACTS = ("fact_orders", "fact_reviews")
STAR_TABLES = (*DIMENSIONS, *FACTS)
MART_TABLES = ("customer_summary", "rfm_segments", "cohort_retention", "seller_health")

# Marts that depend on the analysis date, mapped to their label columns.
DATE_DEPENDENT_LABELS = {
    "customer_summary": ["customer_segment"],
    "rfm_segments": ["rfm_segment", "campaign_type"],
    "seller_health": ["health_tier", "trend_status"],
}

# Tables that only add columns to a base model, so the stored table can also replace that model.
BASE_MODELS = {
    "fact_orders": "ordered_items",
    "dim_customers": "customers",
    "dim_sellers": "current_sellers",
}

# The only fact columns that the marts and the dashboard read.
SHARED_COLUMNS = {
    "fact_orders": (
        "order_id",
        "order_item_id",
        "customer_id",
        "product_id",
        "seller_id",
        "order_status",
        PURCHASED_AT,
        "price",
        "freight_value",
        "total_payment_value",
        "delivery_days",
        "is_late",
    ),
    "fact_reviews": ("order_id", "customer_id", "review_score", "review_creation_date"),
}


class Marketplace:
    """Exposes each model as a cached attribute, built lazily from its upstream models."""

    # Whether the raw items, the raw reviews and the facts are known to be free of key skew.
    even_items = even_reviews = even_facts = False

    def __init__(
        self, spark: SparkSession, raw: RawTables, options: ModelOptions | None = None
    ) -> None:
        self.spark = apply_defaults(spark)
        self.raw = raw
        self.options = options or ModelOptions()
        self._ready: dict[str, DataFrame] = {}
        self.packed = (
            self if isinstance(self, PackedMarketplace) else PackedMarketplace(self)
        )

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str, **options) -> Marketplace:
        """Open the raw tables in ``data_dir``. Keyword arguments are passed to ``ModelOptions``."""
        return cls(
            spark, RawTables(Warehouse(spark, data_dir)), ModelOptions(**options)
        )

    @classmethod
    def stored(
        cls,
        spark: SparkSession,
        output: OutputStore,
        options: ModelOptions | None = None,
    ) -> Marketplace:
        """Open the daily job's latest release, together with the raw load it was built from.

        Materialized tables are read from storage instead of being recomputed.
        """
        release = output.served()
        market = cls(spark, RawTables(release.load.raw), options)
        market.use(**release.marts.read_all(*STAR_TABLES, *MART_TABLES))
        snapshot = market.dim_sellers_history.select(*SNAPSHOT_SCHEMA.names)
        # The stored customer summary has every purchase history column that the reports need.
        return market.use(
            purchase_history=market.customer_summary, seller_snapshot=snapshot
        )

    def ready(self, name: str) -> DataFrame | None:
        """Return the model if it was registered by ``use`` or ``store``, otherwise ``None``."""
        return self._ready.get(name)

    def models(self, *names: str) -> dict[str, DataFrame]:
        """Return the requested models, keyed by name."""
        return {name: getattr(self, name) for name in names}

    def create_views(self, *names: str) -> None:
        """Register the named models as temporary views for use in ``spark.sql``."""
        for name, model in self.models(*names).items():
            model.createOrReplaceTempView(name)

    def use(self, **tables: DataFrame) -> Marketplace:
        """Override models with the given tables of the same name in all subsequently built plans."""
        for name, table in tables.items():
            if not isinstance(getattr(Marketplace, name, None), locked_cached_property):
                raise AttributeError(f"There is no model called {name}.")
            for market, convert_ids in {
                self: unpack_ids,
                self.packed: pack_ids,
            }.items():
                overrides = dict.fromkeys(
                    (name, BASE_MODELS.get(name, name)), convert_ids(table)
                )
                market._ready.update(overrides)
                vars(market).update(overrides)
        return self

    def store(self, *names: str, warehouse: Warehouse | None = None) -> Marketplace:
        """Materialize the named models, overwriting their tables, and use those in subsequent plans.

        Without a warehouse they are written to shared scratch space, which avoids recomputing a
        model that a plan references several times.
        """
        target = warehouse or Warehouse(self.spark)

        def materialize(name: str) -> DataFrame:
            df = getattr(self.packed, name)
            if name == "fact_orders":
                # Clustering items by order improves compression on disk and in later shuffles.
                df = df.sortWithinPartitions("order_id")
            return target.replace(name, unpack_ids(df))

        return self.use(**map_concurrently(self.spark, names, materialize))

    def share_facts(self) -> Marketplace:
        """Materialize the facts in scratch space, to build several marts without the full star schema."""
        if "fact_orders" in self._ready:
            return self
        full_facts = self.packed.models(*SHARED_COLUMNS)
        pruned_facts = {
            name: full_facts[name].select(*columns)
            for name, columns in SHARED_COLUMNS.items()
        }
        return self.use(**pruned_facts).store(*pruned_facts, "customers")

    def _with_date(self, name: str) -> list:
        """A model and the analysis date. The one is planned while the other is looked up."""
        return run_concurrently(
            self.spark, lambda: getattr(self, name), lambda: self.as_of
        )

    # Hot keys in the source tables, which joins must handle separately to avoid skew

    @locked_cached_property
    def hot_orders(self) -> list[str]:
        return find_hot_keys(self.raw["raw_orders"], "order_id")

    @locked_cached_property
    def hot_customers(self) -> list[str]:
        is_ready = "customers" in self._ready
        return find_hot_keys(
            self.customers if is_ready else self.raw["raw_customers"], "customer_id"
        )

    @locked_cached_property
    def hot_products(self) -> list[str]:
        is_ready = "dim_products" in self._ready
        return find_hot_keys(
            self.dim_products if is_ready else self.raw["raw_products"], "product_id"
        )

    # Staging

    @locked_cached_property
    def stg_customers(self) -> DataFrame:
        return staging.stg_customers(self.raw["raw_customers"])

    @locked_cached_property
    def stg_sellers(self) -> DataFrame:
        return staging.stg_sellers(self.raw["raw_sellers"])

    @locked_cached_property
    def stg_geolocation(self) -> DataFrame:
        return staging.stg_geolocation(self.raw["raw_geolocation"])

    @locked_cached_property
    def stg_orders(self) -> DataFrame:
        return staging.stg_orders(self.raw["raw_orders"])

    @locked_cached_property
    def stg_order_items(self) -> DataFrame:
        return staging.stg_order_items(self.raw["raw_order_items"])

    @locked_cached_property
    def stg_order_payments(self) -> DataFrame:
        return staging.stg_order_payments(self.raw["raw_order_payments"])

    @locked_cached_property
    def stg_order_reviews(self) -> DataFrame:
        return staging.stg_order_reviews(
            self.raw["raw_order_reviews"], self.even_reviews
        )

    @locked_cached_property
    def stg_products(self) -> DataFrame:
        return staging.stg_products(
            self.raw["raw_products"], self.raw["raw_category_translation"]
        )

    # Star schema

    @locked_cached_property
    def zip_centroids(self) -> DataFrame:
        return dimensions.zip_centroids(self.stg_geolocation)

    @locked_cached_property
    def customers(self) -> DataFrame:
        return self.stg_customers

    @locked_cached_property
    def dim_customers(self) -> DataFrame:
        return dimensions.dim_customers(self.stg_customers, self.zip_centroids)

    @locked_cached_property
    def dim_products(self) -> DataFrame:
        return dimensions.dim_products(self.stg_products)

    @locked_cached_property
    def current_sellers(self) -> DataFrame:
        return dimensions.current_sellers(self.stg_sellers)

    @locked_cached_property
    def dim_sellers(self) -> DataFrame:
        return dimensions.dim_sellers(self.current_sellers, self.zip_centroids)

    @locked_cached_property
    def seller_snapshot(self) -> DataFrame:
        return replay_history(self.raw["raw_seller_extracts"], self.stg_sellers)

    @locked_cached_property
    def dim_sellers_history(self) -> DataFrame:
        return dimensions.dim_sellers_history(self.seller_snapshot, self.zip_centroids)

    @locked_cached_property
    def order_payment_totals(self) -> DataFrame:
        return facts.order_payment_totals(self.stg_order_payments)

    @locked_cached_property
    def ordered_items(self) -> DataFrame:
        items = facts.ordered_items(
            self.stg_order_items, self.stg_orders, self.hot_orders
        )
        before_cutoff = F.col(PURCHASED_AT) < utc_literal(self.options.as_of)
        return items.filter(before_cutoff) if self.options.cutoff else items

    @locked_cached_property
    def fact_orders(self) -> DataFrame:
        return facts.fact_orders(
            self.ordered_items, self.order_payment_totals, self.even_items
        )

    @locked_cached_property
    def fact_reviews(self) -> DataFrame:
        return facts.fact_reviews(
            self.stg_order_reviews, self.stg_orders, self.hot_orders
        )

    @locked_cached_property
    def deliveries(self) -> DataFrame:
        return facts.deliveries(self.fact_orders, self.options.excluded_orders)

    @locked_cached_property
    def sales(self) -> DataFrame:
        return self.deliveries.filter("is_sale")

    @locked_cached_property
    def analysis_date(self) -> str | None:
        date = self.options.as_of and str(self.options.as_of)
        if date is None and "ordered_items" not in self._ready:
            date = facts.analysis_date(
                facts.get_latest_order_items(self.stg_order_items, self.stg_orders)
            )
        return date or facts.analysis_date(self.ordered_items)

    @property
    def as_of(self) -> Column:
        return F.lit(self.analysis_date).cast("timestamp_ntz")

    # Analytical marts

    @locked_cached_property
    def delivered_orders(self) -> DataFrame:
        return customers.delivered_orders(
            self.fact_orders, self.customers, self.even_facts
        )

    @locked_cached_property
    def purchase_history(self) -> DataFrame:
        return customers.purchase_history(self.delivered_orders)

    @locked_cached_property
    def customer_summary(self) -> DataFrame:
        return customers.customer_summary(
            self.purchase_history,
            self.fact_reviews,
            self.customers,
            self.zip_centroids,
            self.as_of,
        )

    @locked_cached_property
    def rfm_scores(self) -> DataFrame:
        return rfm.rfm_scores(*self._with_date("purchase_history"))

    @locked_cached_property
    def rfm_segments(self) -> DataFrame:
        return rfm.rfm_segments(self.rfm_scores, self.as_of)

    @locked_cached_property
    def cohort_retention(self) -> DataFrame:
        return cohorts.cohort_retention(self.delivered_orders)

    @locked_cached_property
    def seller_orders(self) -> DataFrame:
        policy = self.options.health_policy
        return sellers.seller_orders(
            self.ordered_items, self.fact_reviews, policy, self.even_facts
        )

    @locked_cached_property
    def seller_measures(self) -> DataFrame:
        policy = self.options.health_policy
        return sellers.seller_measures(*self._with_date("seller_orders"), policy)

    @locked_cached_property
    def seller_health(self) -> DataFrame:
        policy = self.options.health_policy
        return sellers.seller_health(self.seller_measures, self.current_sellers, policy)

    # Intermediate reports used by other reports

    @locked_cached_property
    def weighted_sales(self) -> DataFrame:
        once_per_item = self.options.once_per_item
        return sales.weight_by_review_count(
            self.sales, self.fact_reviews, once_per_item, self.even_facts
        )

    @locked_cached_property
    def order_tallies(self) -> DataFrame:
        return sales.aggregate_metrics_by_order(self.weighted_sales)

    @locked_cached_property
    def delivery_tallies(self) -> DataFrame:
        once_per_item = self.options.once_per_item
        items = sales.weight_by_review_count(
            self.deliveries, self.fact_reviews, once_per_item
        )
        return sales.aggregate_metrics_by_order(items)

    @locked_cached_property
    def state_scorecard(self) -> DataFrame:
        history = self.ready("purchase_history")
        return states.state_scorecard(
            self.delivery_tallies if history is None else self.order_tallies,
            self.customers,
            self.current_sellers,
            self.seller_health,
            history,
            self.raw["state_lookup"],
        )

    @locked_cached_property
    def addresses(self) -> DataFrame:
        if self.options.once_per_person:
            return customers.purchase_history(self.delivered_orders)
        return self.customers

    @locked_cached_property
    def rfm_by_state(self) -> DataFrame:
        return states.rfm_by_state(self.rfm_segments, self.addresses)

    @locked_cached_property
    def category_sales(self) -> DataFrame:
        return categories.category_sales(self.sales, self.dim_products)

    @locked_cached_property
    def category_repeat_rate(self) -> DataFrame:
        return categories.category_repeat_rate(
            self.deliveries,
            self.dim_products,
            self.customers,
            self.ready("purchase_history"),
        )


class PackedMarketplace(Marketplace):
    """A marketplace's models with packed IDs, used by the jobs that write and validate them.

    Overrides registered with the parent marketplace's ``use`` also apply here. IDs are packed on
    read, and callers must unpack them before writing or returning a result.
    """

    def __init__(self, parent: Marketplace) -> None:
        super().__init__(parent.spark, _PackedTables(parent.raw), parent.options)
        self._plain = parent

    @locked_cached_property
    def even_orders(self) -> bool:
        return has_no_hot_keys(self._plain.raw["raw_orders"], "order_id")

    @locked_cached_property
    def even_items(self) -> bool:
        return (
            has_no_hot_keys(self._plain.raw["raw_order_items"], "order_id")
            and self.even_orders
        )

    @locked_cached_property
    def even_reviews(self) -> bool:
        return (
            has_no_hot_keys(self._plain.raw["raw_order_reviews"], "order_id")
            and self.even_orders
        )

    @locked_cached_property
    def even_facts(self) -> bool:
        items, reviews = map(self._plain.ready, FACTS)
        if items is None or reviews is None:
            # Assume skew, because sampling unmaterialized facts would require computing them.
            return False
        return has_no_hot_keys(items, "order_id", "customer_id") and has_no_hot_keys(
            reviews, "order_id"
        )

    @locked_cached_property
    def analysis_date(self) -> str | None:
        return self._plain.analysis_date

    @locked_cached_property
    def seller_snapshot(self) -> DataFrame:
        return pack_ids(self._plain.seller_snapshot)

    @locked_cached_property
    def rfm_scores(self) -> DataFrame:
        history, as_of = self._with_date("purchase_history")
        return pack_ids(rfm.rfm_scores(unpack_ids(history), as_of))


class _PackedTables(dict[str, DataFrame]):
    def __init__(self, tables: Mapping[str, DataFrame]) -> None:
        super().__init__()
        self._tables = tables

    def __missing__(self, name: str) -> DataFrame:
        return self.setdefault(name, pack_ids(self._tables[name]))


def load_marketplace(spark: SparkSession, data_dir: str) -> Marketplace:
    """Load a marketplace from a directory of raw tables or from the daily job's output directory."""
    output = OutputStore(spark, data_dir)
    if Location(spark, output.raw.folder).exists():
        return Marketplace.stored(spark, output)
    return Marketplace.open(spark, data_dir)
