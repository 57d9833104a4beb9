"""Preparing text for language-model training: cleaning, matching, scoring, formatting and packing."""
