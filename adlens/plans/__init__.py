"""Ready-to-run jobs: each takes ``(spark, base_dir)``, reads the stored tables
below ``base_dir`` and returns a DataFrame.  SQL constants beside a job state
what it returns in DuckDB's dialect, over views named after the tables; the
tests compare each job with its SQL."""
