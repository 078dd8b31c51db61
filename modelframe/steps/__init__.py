"""Feature engineering steps. Each is fitted on training data only and then applied to any data without refitting."""

from modelframe.steps.base import RowStep, Step
from modelframe.steps.categories import (
    EncodeEffects,
    HashIndicators,
    HashTokens,
    Indicators,
    MarkNovel,
    MarkUnknown,
    PoolRare,
    TokenWeights,
)
from modelframe.steps.filters import Drop, DropConstant, DropCorrelated, DropDependent
from modelframe.steps.numeric import (
    Center,
    Derive,
    ImputeMedian,
    Interact,
    Log,
    NaturalSpline,
    Normalize,
    PrincipalComponents,
    Scale,
)
from modelframe.steps.rows import (
    Downsample,
    DropIncomplete,
    DropMutualRivals,
    Interpolate,
    Jitter,
    KeepNearMisses,
    KeepRows,
    RebalanceVectors,
    SampleRows,
    SliceRows,
    Upsample,
)

__all__ = [
    "Center",
    "Derive",
    "Downsample",
    "Drop",
    "DropConstant",
    "DropCorrelated",
    "DropDependent",
    "DropIncomplete",
    "DropMutualRivals",
    "EncodeEffects",
    "HashIndicators",
    "HashTokens",
    "ImputeMedian",
    "Indicators",
    "Interact",
    "Interpolate",
    "Jitter",
    "KeepNearMisses",
    "KeepRows",
    "Log",
    "MarkNovel",
    "MarkUnknown",
    "NaturalSpline",
    "Normalize",
    "PoolRare",
    "PrincipalComponents",
    "RebalanceVectors",
    "RowStep",
    "SampleRows",
    "Scale",
    "SliceRows",
    "Step",
    "TokenWeights",
    "Upsample",
]
