"""Operators Spark lacks as one call: ordered frames without a single-task window, exact
quantiles from ranks, keyed upserts, and size-checked broadcasts."""
