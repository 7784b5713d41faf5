"""Composed jobs: staging and star-schema models, city reports, loads of the raw
table, and the warehouse refresh with its quality gate and layout jobs."""
