"""Hockey shots: encoding high-cardinality player columns and predicting whether a shot is on goal."""

from modelframe.plans.shots.preparation import (
    class_rebalance,
    geometry_features,
    indicator_names,
    indicator_screening,
    level_codes,
    player_effects,
    player_hashing,
    random_sample,
    rare_shooter_pooling,
    three_way_split,
    unknown_novel_levels,
)

__all__ = [
    "class_rebalance",
    "geometry_features",
    "indicator_names",
    "indicator_screening",
    "level_codes",
    "player_effects",
    "player_hashing",
    "random_sample",
    "rare_shooter_pooling",
    "three_way_split",
    "unknown_novel_levels",
]
