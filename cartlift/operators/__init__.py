"""DataFrame-in, DataFrame-out operators of the basket engine."""
