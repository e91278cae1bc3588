"""Preparing training data for language models, from whole document tables."""
