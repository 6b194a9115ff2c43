"""Incremental refresh of the stored facts and marts from the order change feed, between full extracts."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.concurrency import map_concurrently
from marketlens.functions.ids import pack_ids, unpack_ids
from marketlens.operators.joins import KeySet
from marketlens.operators.rows import create_empty_df, union_all
from marketlens.plans import layers
from marketlens.plans.marketplace import (
    DATE_DEPENDENT_LABELS,
    FACTS,
    MART_TABLES,
    Marketplace,
)
from marketlens.plans.output import OutputStore
from marketlens.sources.raw import RawTables
from marketlens.sources.schemas import RAW_SCHEMAS
from marketlens.staging.models import has_order_id, stg_order_changes
from marketlens.star import facts
from marketlens.storage.warehouse import Warehouse

# Fact and mart inputs that the change feed does not affect.
FACT_INPUTS = ("stg_order_items", "order_payment_totals", "stg_order_reviews")
MART_INPUTS = ("customers", "current_sellers", "zip_centroids")

# Intermediate models for the marts, in which each order is computed independently of the others.
ORDER_MODELS = ("delivered_orders", "seller_orders")


class IncrementalRefresh:
    """Maintains the two facts and four marts in ``folder`` (default: a new shared scratch directory).

    The facts from the full extract are never rewritten. Fact rows for changed orders are stored
    separately and override the original rows on read. Only those orders are joined to customers
    and reviews again. The marts are fully rebuilt, because a new analysis date and new quintiles
    can affect any of their rows.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.spark = spark
        self.output = OutputStore(spark, folder)
        self._extract = Warehouse(spark, f"{self.output.folder}/extract")
        self._changes = Warehouse(spark, f"{self.output.folder}/changes")

    def start(self, data_dir: str) -> None:
        """Build all six tables from the raw tables in ``data_dir`` and discard earlier increments."""
        market = Marketplace.open(self.spark, data_dir)
        market.store(*FACT_INPUTS, *MART_INPUTS, warehouse=self._extract)
        market.store(*FACTS, warehouse=self._extract)
        market.store(*ORDER_MODELS, warehouse=self._extract)
        empty_feed_df = create_empty_df(self.spark, RAW_SCHEMAS["raw_order_feed"])
        empty_facts = {
            name: fact.limit(0) for name, fact in market.models(*FACTS).items()
        }
        self._store_changes(
            orders=stg_order_changes(empty_feed_df),
            unusable=empty_feed_df,
            **empty_facts,
        )
        layers.write_marts(market, self.output)

    def apply(self, messages: DataFrame) -> None:
        """Upsert change feed messages into the stored tables without reading any source table.

        The record with the highest ``feed_sequence`` is kept for each order, so increments may
        overlap or arrive out of order, and an interrupted increment can safely be retried.
        """
        changes_df = self._changes.read("orders").unionByName(
            stg_order_changes(messages)
        )
        latest_row = F.max_by(F.struct("*"), "feed_sequence").alias("row")
        latest_df = changes_df.groupBy("order_id").agg(latest_row).select("row.*")
        invalid_df = (
            self.unusable().unionByName(messages.filter(~has_order_id())).distinct()
        )
        orders = pack_ids(
            self._store_changes(orders=latest_df, unusable=invalid_df)["orders"]
        )

        changed_keys = KeySet(orders, "order_id")
        fact_inputs = self._extract.read_all(*FACT_INPUTS)
        items, totals, reviews = (
            changed_keys.matching(pack_ids(df)) for df in fact_inputs.values()
        )
        self._store_changes(
            fact_orders=unpack_ids(
                facts.fact_orders(facts.ordered_items(items, orders), totals)
            ),
            fact_reviews=unpack_ids(facts.fact_reviews(reviews, orders)),
        )
        self._rebuild_marts(changed_keys)

    def tables(self) -> dict[str, DataFrame]:
        """Return a snapshot of the six tables. Later increments do not affect these DataFrames."""
        current_facts = {name: unpack_ids(fact) for name, fact in self._facts().items()}
        return current_facts | self.output.marts.read_all(*MART_TABLES)

    def unusable(self) -> DataFrame:
        """Return the deduplicated messages that have no order ID."""
        return self._changes.read("unusable")

    def _store_changes(self, **tables: DataFrame) -> dict[str, DataFrame]:
        return map_concurrently(
            self.spark, tables, lambda name: self._changes.replace(name, tables[name])
        )

    def _facts(self) -> dict[str, DataFrame]:
        def read_merged_fact(name: str) -> DataFrame:
            changed_df = pack_ids(self._changes.read(name))
            unchanged_df = KeySet(changed_df, "order_id").others(
                pack_ids(self._extract.read(name))
            )
            return changed_df.unionByName(unchanged_df)

        return map_concurrently(self.spark, FACTS, read_merged_fact)

    def _rebuild_marts(self, changed_keys: KeySet) -> None:
        raw = RawTables(self._extract)
        changed_facts = self._changes.read_all(*FACTS)
        market = Marketplace(self.spark, raw)
        market.use(**self._facts(), **self._extract.read_all(*MART_INPUTS))
        customer_keys = KeySet(pack_ids(changed_facts["fact_orders"]), "customer_id")
        incremental_market = Marketplace(self.spark, raw)
        incremental_market.use(
            **changed_facts, customers=customer_keys.matching(market.packed.customers)
        )
        for name, changed_df in incremental_market.packed.models(*ORDER_MODELS).items():
            unchanged_df = changed_keys.others(pack_ids(self._extract.read(name)))
            market.use(**{name: changed_df.unionByName(unchanged_df)})
        layers.write_marts(market, self.output)


def get_label_changes(
    before: Mapping[str, DataFrame], after: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per customer or seller label that differs between two snapshots of the marts.

    ``old_label`` is null for members added to a mart, and ``new_label`` is null for those removed.
    """

    def compare_labels(mart: str, dimensions: list[str]) -> DataFrame:
        member_id = F.col(before[mart].columns[0]).alias("member_id")
        old_df, new_df = (
            pack_ids(snapshot[mart].select(member_id, F.struct(*dimensions)))
            for snapshot in (before, after)
        )
        joined_df = old_df.toDF("member_id", "old").join(
            new_df.toDF("member_id", "new"), "member_id", "full"
        )
        label_structs = [
            F.struct(
                F.lit(name).alias("dimension"),
                "member_id",
                F.col("old")[name].alias("old_label"),
                F.col("new")[name].alias("new_label"),
            )
            for name in dimensions
        ]
        return joined_df.select(F.inline(F.array(*label_structs)))

    labels_df = union_all(
        compare_labels(*mart_labels) for mart_labels in DATE_DEPENDENT_LABELS.items()
    )
    return unpack_ids(labels_df.filter(~F.equal_null("old_label", "new_label")))
