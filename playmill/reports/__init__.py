"""Read-only reports on games, tags, users and playtime. Each takes a SparkSession and a dataset directory."""
