"""End-to-end jobs; each public job takes ``(spark, base_dir)``."""
