"""Prepare text corpora for training language models.

A document is a row with an integer ``doc_id`` and a ``text``. Nothing else in the library
depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
