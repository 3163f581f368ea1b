"""Operators that prepare a corpus for training language models.

Text operators read the ``doc_id`` and ``text`` columns; vector operators read ``vec_id`` and
``embedding``. Other columns are ignored or passed through regardless of name, and empty input
produces empty output. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value into task closures so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
