"""Corpus preprocessing for language model training: filtering, deduplication, decontamination and tokenization.

Each operator is a DataFrame transformation in its own module; ``jobs`` applies them to the corpus tables.
"""
