"""Score logs from external models: binary and multiclass metrics and curves, in batch and streaming jobs."""

from modelframe.plans.score_logs.binary import (
    binary_approximate_roc,
    binary_model_report,
    binary_roc_curve,
    binary_threshold_sweep,
)
from modelframe.plans.score_logs.multiclass import (
    multiclass_class_metrics,
    multiclass_class_sensitivity,
    multiclass_confusion_matrix,
    multiclass_fold_accuracy,
    multiclass_gain_lift_precision,
    multiclass_probability_metrics,
    multiclass_roc_by_fold,
    multiclass_stream_recall,
)

__all__ = [
    "binary_approximate_roc",
    "binary_model_report",
    "binary_roc_curve",
    "binary_threshold_sweep",
    "multiclass_class_metrics",
    "multiclass_class_sensitivity",
    "multiclass_confusion_matrix",
    "multiclass_fold_accuracy",
    "multiclass_gain_lift_precision",
    "multiclass_probability_metrics",
    "multiclass_roc_by_fold",
    "multiclass_stream_recall",
]
