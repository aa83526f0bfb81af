"""Preparing training text for language models: counting, cleaning, deduplicating and packing."""
