"""End-to-end jobs: each reads the landed tables from a folder and returns the
job's result as a DataFrame (writing its tables where the job owns one)."""
