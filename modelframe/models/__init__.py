"""Learners that fit any number of candidate models on any number of splits in shared passes over the data."""

from modelframe.models.hinge_search import HingeSearch
from modelframe.models.linear import LinearRegression, LogisticRegression
from modelframe.models.mixed import MixedRegression
from modelframe.models.survival import WeibullRegression
from modelframe.models.training import Learner
from modelframe.models.trees import BaggedTrees, DecisionTree, RandomForest
from modelframe.models.wide import WideLogisticRegression

__all__ = [
    "BaggedTrees",
    "DecisionTree",
    "HingeSearch",
    "Learner",
    "LinearRegression",
    "LogisticRegression",
    "MixedRegression",
    "RandomForest",
    "WeibullRegression",
    "WideLogisticRegression",
]
