"""Flower jobs: a multiclass random forest and nearest-neighbor resampling methods for class imbalance."""

from modelframe.plans.flowers.balancing import (
    boundary_oversample,
    jitter_oversample,
    mutual_neighbor_removal,
    near_miss_undersample,
    synthetic_oversample,
)
from modelframe.plans.flowers.modeling import decorrelate_scale, species_forest

__all__ = [
    "boundary_oversample",
    "decorrelate_scale",
    "jitter_oversample",
    "mutual_neighbor_removal",
    "near_miss_undersample",
    "species_forest",
    "synthetic_oversample",
]
