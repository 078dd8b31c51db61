"""DataFrame transformations that keep partitions balanced regardless of input size or data skew."""
