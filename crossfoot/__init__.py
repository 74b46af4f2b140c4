"""Crossfoot: reconcile a reporting API with a warehouse, then quantify and explain differences."""

from crossfoot.operators.compare import Comparison, MissingColumnsError, reconcile
from crossfoot.operators.summaries import case_summary, metric_summary
from crossfoot.plans.cases import Case, CaseContext, CleanerRegistry, run_case
from crossfoot.plans.periods import Period, UncoveredPeriodError
from crossfoot.plans.suite import run_suite
from crossfoot.session import build_session
from crossfoot.sources.tables import (
    CatalogTables,
    JdbcCatalog,
    JdbcSplit,
    JdbcTables,
    ParquetTables,
)

__all__ = [
    "Case",
    "CaseContext",
    "CatalogTables",
    "CleanerRegistry",
    "Comparison",
    "JdbcCatalog",
    "JdbcSplit",
    "JdbcTables",
    "MissingColumnsError",
    "ParquetTables",
    "Period",
    "UncoveredPeriodError",
    "build_session",
    "case_summary",
    "metric_summary",
    "reconcile",
    "run_case",
    "run_suite",
]
