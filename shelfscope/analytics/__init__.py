"""Exact analyses of products, customers, categories and links beyond the dashboard."""
