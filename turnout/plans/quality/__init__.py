"""Audits of the source data and of the cleaning rules."""
