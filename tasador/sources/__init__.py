"""Readers for listing tables and raw CSV exports, and writers for result tables."""
