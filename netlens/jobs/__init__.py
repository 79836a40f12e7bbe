"""Batch ETL jobs. Each job documents its behavior when rerun after an interruption."""
