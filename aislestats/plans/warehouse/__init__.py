"""Warehouse tables derived from the events, for downstream reports and tools."""
