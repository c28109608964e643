"""Readers of the raw tables and executor-side fetchers of the curriculum API."""
