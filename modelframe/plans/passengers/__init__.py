"""Passengers dataset: from raw CSV ingestion to survival prediction."""

from modelframe.plans.passengers.cleaning import cleaned, model_features
from modelframe.plans.passengers.exploration import (
    age_band_survival,
    column_profile,
    level_coverage,
    missing_summary,
    outcome_histograms,
    survival_rates,
)
from modelframe.plans.passengers.ingest import (
    csv_round_trip,
    ingest_manifest_files,
    ingest_manifest_lines,
)

__all__ = [
    "age_band_survival",
    "cleaned",
    "column_profile",
    "csv_round_trip",
    "ingest_manifest_files",
    "ingest_manifest_lines",
    "level_coverage",
    "missing_summary",
    "model_features",
    "outcome_histograms",
    "survival_rates",
]
