"""Operators that prepare text for training language models.

Each module holds one operator, which takes a DataFrame and keeps its own general interface, and one job that applies
it to the stored tables of a folder.
"""
