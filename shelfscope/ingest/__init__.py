"""Parse numbered dump lines into typed products, links, categories and reviews."""
