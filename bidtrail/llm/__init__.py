"""Operators that prepare text for training language models: filtering, deduplication, packing.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Each operator selects only the
columns it needs, so extra input columns never collide with its own. Nothing else in the library
depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
