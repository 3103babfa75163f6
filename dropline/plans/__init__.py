"""Whole jobs taking (spark, folder): the ingest routes, audit, rejects and reports."""
