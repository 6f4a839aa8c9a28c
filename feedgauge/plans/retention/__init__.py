"""Cohorts and retention."""
