"""Data quality checks for incoming deliveries and loaded tables."""
