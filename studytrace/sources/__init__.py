"""Readers for input tables and CSV files, and writers for intermediate and final results."""
