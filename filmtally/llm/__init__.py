"""Operators that prepare web text for training language models.

Each module holds one operator: a function of DataFrames with its parameters.
:mod:`filmtally.llm.jobs` applies them to the tables of a dataset folder.
"""
