"""Operators for preparing training text: deduplication, quality scoring,
tokenising, chat rendering, page extraction and packing.

Each module holds one operator and the job that applies it to a table.
Nothing else in the package imports this subpackage.
"""
