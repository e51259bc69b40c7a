"""Operators for preparing text corpora for language-model training.

Each module holds one operator with its own parameters and outputs, and one
``run_*`` function that applies it to a folder of source tables.
"""
