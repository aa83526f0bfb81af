"""Readers for raw inputs and writers for results."""
