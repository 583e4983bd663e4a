"""Readers for input tables and landed responses, and writers for job outputs."""
