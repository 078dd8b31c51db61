"""Decision trees, bagged trees, random forests and gradient boosting.

Spark first bins the predictors and aggregates the rows into *cells*: distinct bin combinations with their outcome
totals. The cells stay distributed. Many trees are grown together from histograms aggregated across partitions, until
their subtrees are small enough to finish within a single task. Random draws are determined by the seed, the tree and
the row, so the trees do not depend on partitioning, core count or size limits.
"""

from modelframe.models.trees.forest import BaggedTrees, DecisionTree, RandomForest

__all__ = ["BaggedTrees", "DecisionTree", "RandomForest"]
