"""Readers for JSON files, stored tables and message topics."""
