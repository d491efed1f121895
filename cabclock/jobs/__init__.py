"""Batch jobs. Each publishes tables or a model under an output path and can be rerun safely."""
