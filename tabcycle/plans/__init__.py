"""Workload jobs: each public function takes ``(spark, root)``, reads the
tables stored under ``root`` and returns the job's result DataFrame."""
