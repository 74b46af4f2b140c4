"""Jobs for team spreadsheets: trackers, field catalogues and historical run logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from crossfoot.frames import union_all
from crossfoot.jobs import marketplace as market
from crossfoot.operators import run_logs, trackers
from crossfoot.operators.joins import lookup_join
from crossfoot.plans import publishing
from crossfoot.plans.pulls import land_records, unpack_json
from crossfoot.sources.tables import ParquetTables, TableResolver
from crossfoot.storage import materialize, resolve_output_folder, save_table, stage

AD_REPORTS = ("keyword", "targeting", "search_term")
# Feeds that only provide shop and listing reference data for other checks.
HELPER_FEEDS = ("shop_list", "listing")
# History is loaded by save time in [start, end) date windows, which may overlap.
HISTORY_WINDOWS = ((None, "2026-07-01"), ("2026-06-01", None))

_CHECK_KEYS = ("team_id", *run_logs.CHECK_NAMES, "period")
