"""DataFrame-to-DataFrame operators: punctuality reports, hourly rollups and the
reports answered from them, newest-arrival lookups, data-quality checks and
skew-safe delay propagation."""
