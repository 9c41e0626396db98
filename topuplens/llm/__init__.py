"""Text corpus preparation for language models: filtering, deduplication, mixing, tokenization and archives.

Operators take a DataFrame with an integer `doc_id` column and a `text` column. Unless documented
otherwise, null text is treated as empty, each input row produces one output row, empty input produces
an empty result, and other columns are ignored regardless of name. Text is never truncated, so
task memory scales with the longest document.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
