"""Preparing text for language-model training: filters, near duplicates, tokens, packing.

Each module holds one operator over DataFrames; ``queries`` applies them to a
folder of tables.
"""
