"""Shared test utilities: synthetic data, reference implementations and comparison helpers."""
