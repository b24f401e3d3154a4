"""Sketch-based approximate metrics that trade a small, documented error for far less shuffle."""
