"""Operators that prepare a text corpus for training language models.

Each takes a DataFrame with an integer `doc_id` and a string `text`. Unless documented otherwise,
null text is treated as empty, texts are not truncated, every input row produces one output row even
if its id is null or duplicated, empty input produces empty output, and extra columns are ignored
regardless of their names. Filters pass those columns through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
