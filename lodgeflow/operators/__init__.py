"""Generic DataFrame operators: dedup, quantiles, dense keys, histograms, correlation, lookups, top-k."""
