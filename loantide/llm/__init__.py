"""Text corpus preparation for language-model training: filtering, deduplication, decontamination and packing.

Operators take and return DataFrames. A documents table has an integer ``doc_id`` column and a ``text`` column.
Nothing else in the library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle this subpackage by value, so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
