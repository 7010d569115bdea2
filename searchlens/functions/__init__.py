"""Per-row column expressions (calendar and price features)."""
