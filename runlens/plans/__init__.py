"""Building blocks for query plans that keep partitions balanced under key skew."""
