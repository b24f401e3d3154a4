"""Schemas and readers for the event tables, configuration tables and raw export."""
