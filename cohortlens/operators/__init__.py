"""DataFrame -> DataFrame building blocks of the cohort jobs."""
