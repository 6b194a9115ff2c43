"""Pipeline definitions that connect the layers, and the daily job that writes and publishes them."""
