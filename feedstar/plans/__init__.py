"""Whole jobs built from the operators: loads, ingestion, audits, reports."""
