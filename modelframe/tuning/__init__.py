"""Model selection: hyperparameter grids, grid search with resampling, racing and stacking."""

from modelframe.tuning.grids import (
    Candidate,
    Grid,
    Range,
    candidates,
    cross_workflows,
    crossing,
    default_ranges,
    range_table,
    regular_grid,
    spread_grid,
)
from modelframe.tuning.pruning import PruningPath, pruning_path
from modelframe.tuning.search import (
    FinalFit,
    TuningResult,
    evaluate_predictions,
    final_fit,
    race,
    tune,
)

__all__ = [
    "Candidate",
    "FinalFit",
    "Grid",
    "PruningPath",
    "Range",
    "TuningResult",
    "candidates",
    "cross_workflows",
    "crossing",
    "default_ranges",
    "evaluate_predictions",
    "final_fit",
    "pruning_path",
    "race",
    "range_table",
    "regular_grid",
    "spread_grid",
    "tune",
]
