"""The staging layer: typed, renamed and deduplicated views of the raw tables."""
