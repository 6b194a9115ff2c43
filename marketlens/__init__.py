"""Marketplace analytics on Spark: from raw order tables to marts, reports and alerts."""

__version__ = "0.1.0"
