"""Frog embryo jobs: resampling, decision trees and random forests for hatching latency, and model deployment."""

from modelframe.plans.hatching.modeling import (
    balanced_classifier,
    cross_validated_final_fit,
    deployed_stream_scoring,
    errors_by_reflex,
    tree_model,
    tree_pruning,
    tree_segments,
)
from modelframe.plans.hatching.preparation import (
    bootstrap_resamples,
    latency_box_stats,
    latency_histogram,
    mixed_type_oversample,
    stratified_folds,
    stratified_validation_split,
)

__all__ = [
    "balanced_classifier",
    "bootstrap_resamples",
    "cross_validated_final_fit",
    "deployed_stream_scoring",
    "errors_by_reflex",
    "latency_box_stats",
    "latency_histogram",
    "mixed_type_oversample",
    "stratified_folds",
    "stratified_validation_split",
    "tree_model",
    "tree_pruning",
    "tree_segments",
]
