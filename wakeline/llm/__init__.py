"""Text corpus preprocessing for language model training.

Operators read ``doc_id``, ``text`` and any other columns listed in their docstrings. Additional columns never
affect them, regardless of name. ``queries`` applies each operator to the tables in a data directory.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
