"""Row-wise column functions, column selectors and small numerical routines that operate on aggregates."""
