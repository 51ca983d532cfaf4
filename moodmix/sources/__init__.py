"""Readers for raw inputs and storage for output tables."""
