"""Readers for stored tables and change topics."""
