"""Reading and writing: Parquet tables, the topic log (file or Kafka), splits and models."""
