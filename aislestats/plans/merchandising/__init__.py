"""Sales and engagement metrics by category, product range and item."""
