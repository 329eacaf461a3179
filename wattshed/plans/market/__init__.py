"""Prices, costs and trading."""
