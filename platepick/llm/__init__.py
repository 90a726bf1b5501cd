"""Operators that turn crawled text into training data for language models.

Each module holds one operator over DataFrames; ``jobs`` holds the entry
points that read named tables from a folder. Nothing else in the library
imports this package.
"""
