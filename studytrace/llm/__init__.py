"""Text preprocessing for LLM training: extraction, filtering, deduplication and tokenisation.

Each module implements one DataFrame or column operator, and ``jobs`` applies them to the tables in
a data directory. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
