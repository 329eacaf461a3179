"""Test suite for wattshed."""
