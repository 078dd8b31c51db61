"""Homes dataset: wide-table profiling, linear price models with inference, and overfitting diagnostics."""

from modelframe.plans.homes.preparation import (
    approximate_profile,
    column_roles,
    correlation_matrix,
    latitude_smoother,
    price_histogram,
    redundant_columns,
    size_components,
    spline_features,
    stratified_split,
    training_only_filter,
    trend_by_type,
)

__all__ = [
    "approximate_profile",
    "column_roles",
    "correlation_matrix",
    "latitude_smoother",
    "price_histogram",
    "redundant_columns",
    "size_components",
    "spline_features",
    "stratified_split",
    "training_only_filter",
    "trend_by_type",
]
