"""Text-corpus operators for preparing training data.

Each module holds one operator on plain DataFrames; ``jobs`` applies them to the
tables of a folder. Nothing else in the library imports this package.
"""
