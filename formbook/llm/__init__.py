"""Operators that turn a text corpus into training data: filter, deduplicate, score and tokenise.

Unless documented otherwise, an operator takes a DataFrame and returns all of its rows with additional
columns. Null text is treated as empty. An output column overwrites an input column of the same
name, and all other input columns pass through unchanged, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
