"""Statistical models fitted to the cohort with Spark."""
