"""Readers for input tables and CSV deliveries, and storage for job outputs."""
