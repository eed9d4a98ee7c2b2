"""Readers and writers for the raw inputs, staged tables, reports and stored state."""
