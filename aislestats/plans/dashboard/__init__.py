"""Interactive dashboard tabs that compare a selected period with the prior period."""
