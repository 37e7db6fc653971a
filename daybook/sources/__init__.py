"""Readers for the stored tables and for uploaded CSV and XLSX files."""
