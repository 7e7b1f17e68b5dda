"""Readers for the source tables and workbooks, and writers for published output."""
