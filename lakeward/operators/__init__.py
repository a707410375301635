"""DataFrame-in, DataFrame-out operators of the governance engine."""
