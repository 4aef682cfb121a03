"""Data quality jobs: the gated orders suite, input routing, key checks and column profiling."""
