"""Visitor journey jobs: visits, funnels, retention and channel attribution."""
