"""Approximations with documented error bounds, for queries that are costly to compute exactly."""
