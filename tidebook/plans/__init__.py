"""Query plan patterns that preserve parallelism under key skew."""
