"""Models trained on warehouse data: predictions, recommendations, segments and risk scores."""
