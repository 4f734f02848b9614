"""Whole jobs: each takes ``(spark, folder)``, reads the survey tables there and returns a DataFrame."""
