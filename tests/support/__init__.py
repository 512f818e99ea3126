"""Shared test utilities: synthetic inputs, brute-force reference models, and table comparison."""
