"""Readers for the landed inputs and writers for stored tables."""
