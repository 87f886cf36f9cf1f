"""Readers for input tables and page directories, and output stores for jobs."""
