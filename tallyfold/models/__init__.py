"""Models fitted to summary statistics that Spark first aggregates from the source tables."""
