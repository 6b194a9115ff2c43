"""The star schema: four dimension tables, two fact tables and the seller address history."""
