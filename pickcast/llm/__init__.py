"""Operators that turn a text corpus into training data for language models.

A corpus is a DataFrame with ``doc_id`` (an integer) and ``text``; some operators also use ``lang`` or ``source``.
All columns are nullable and duplicate rows are allowed. Null text is treated as empty, long text is never truncated,
and empty input produces empty output. Columns added by an operator overwrite input columns of the same name; all
other columns pass through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and executors only need its dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
