"""Structured Streaming jobs: landing-file ingest, per-load fact upserts, running monthly revenue, load quality,
overdue files and unpublished sales.

Progress lives in each query's checkpoint folder, and every sink write is made
idempotent (a file already in the raw table, or a load at or before the fact's
mark, is skipped), so a restarted query neither skips nor repeats work.
"""

from autoledger.streaming.fact_upsert import start_fact_upsert
from autoledger.streaming.ingest import start_landing_ingest
from autoledger.streaming.load_quality import start_load_quality
from autoledger.streaming.missing_files import start_missing_files
from autoledger.streaming.monthly_revenue import start_monthly_revenue
from autoledger.streaming.unpublished_sales import start_unpublished_sales

__all__ = [
    "start_fact_upsert", "start_landing_ingest", "start_load_quality", "start_missing_files", "start_monthly_revenue", "start_unpublished_sales",
]
