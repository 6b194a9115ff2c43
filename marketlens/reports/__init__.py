"""Dashboard and analyst reports computed from the star schema and the marts."""
