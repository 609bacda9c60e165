"""Analytic operators: DataFrame-in, DataFrame-out building blocks per entity."""
