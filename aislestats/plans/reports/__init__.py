"""The weekly refresh: seven reports and run metadata, published as JSON."""
