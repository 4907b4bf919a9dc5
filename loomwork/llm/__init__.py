"""Operators that prepare text and vectors for training language models.

Each module holds one operator with its own general interface; ``reports`` applies
them to the tables of a data folder and returns compact results.
"""
