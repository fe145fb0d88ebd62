"""Corpus preparation for language model training: extraction, filtering, deduplication, tokenization and packing.

The rest of the library does not depend on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle this subpackage by value so that executors need only the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
