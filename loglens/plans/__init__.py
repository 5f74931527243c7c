"""End-to-end jobs, each ``(spark, data_dir) -> DataFrame``, with reference SQL beside the exact ones."""
