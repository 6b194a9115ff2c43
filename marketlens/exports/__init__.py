"""File exports for users and downstream systems: dashboard JSON, downloads and the alert."""
