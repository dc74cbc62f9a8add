"""Readers that turn landed raw inputs into typed staging tables."""
