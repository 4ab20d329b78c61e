"""Exact analyses of dealers, products and regions."""
