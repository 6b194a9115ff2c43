"""Registry of streaming jobs, each wired to its file sources and static tables."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from marketlens.plans.marketplace import Marketplace
from marketlens.streaming import orders, sales, sellers
from marketlens.streaming.live_table import LiveTable, read_inbox


@dataclass(frozen=True)
class Feeds:
    """The streaming and static inputs of a job.

    ``inbox`` is the landing directory, with a subdirectory per raw table, and ``market`` provides
    the static tables. ``files_per_batch`` splits a large backlog into micro-batches that are
    committed separately.
    """

    inbox: str
    market: Marketplace
    files_per_batch: int | None = None

    def arriving(self, table_name: str) -> DataFrame:
        return read_inbox(
            self.market.spark, self.inbox, table_name, self.files_per_batch
        )


def order_upsert(feeds: Feeds, folder: str) -> LiveTable:
    """Upsert the change feed into the orders table."""
    return orders.current_orders(
        feeds.arriving("raw_order_feed"), feeds.market.stg_orders, folder
    )


def daily_order_status(feeds: Feeds, folder: str) -> LiveTable:
    """Count the change feed's messages per day and status."""
    return orders.daily_order_status(feeds.arriving("raw_order_feed"), folder)


def seller_snapshot(feeds: Feeds, folder: str) -> LiveTable:
    """Merge each full extract into the seller history."""
    full_extracts = replace(feeds, files_per_batch=None).arriving("raw_seller_extracts")
    return sellers.seller_snapshot(full_extracts, folder)


def payment_reconciliation(feeds: Feeds, folder: str) -> LiveTable:
    """List the orders whose payment and item totals do not reconcile."""
    payments = feeds.arriving("raw_order_payments")
    items = feeds.arriving("raw_order_items")
    return sales.unbalanced_orders(payments, items, folder)


def seller_review_trend(feeds: Feeds, folder: str) -> LiveTable:
    """Track each seller's review scores over sliding windows."""
    reviews = feeds.arriving("raw_order_reviews")
    marketplace = feeds.market
    sources = marketplace.raw.locations("raw_orders", "raw_order_items")
    return sellers.seller_review_trend(
        reviews, marketplace.ordered_items, sources, folder
    )


def category_revenue(feeds: Feeds, folder: str) -> LiveTable:
    """Keep monthly revenue by category up to date."""
    items = feeds.arriving("raw_order_items")
    marketplace = feeds.market
    sources = marketplace.raw.locations(
        "raw_orders", "raw_products", "raw_category_translation"
    )
    return sales.category_revenue(
        items, marketplace.stg_orders, marketplace.dim_products, sources, folder
    )


Job = Callable[[Feeds, str], LiveTable]

JOBS: dict[str, Job] = {
    job.__name__: job
    for job in (
        order_upsert,
        daily_order_status,
        seller_snapshot,
        payment_reconciliation,
        seller_review_trend,
        category_revenue,
    )
}
