"""Column-level cleaning expressions built from Spark's own functions."""
