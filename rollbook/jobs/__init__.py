"""Batch jobs. Each job takes input and output paths, writes its tables and reports counts."""
