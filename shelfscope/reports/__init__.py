"""The eight standard reports and the dashboard that runs them together."""
