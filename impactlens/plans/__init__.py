"""Composed analyses (feature tables, segmentation, cohorts, summaries) and runnable jobs."""
