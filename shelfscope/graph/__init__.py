"""Iterative jobs over the similar-product graph and the category hierarchy."""
