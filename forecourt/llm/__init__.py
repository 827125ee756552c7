"""Operators that turn a corpus of documents into training data for language models.

Operators take a DataFrame with an integer ``doc_id`` and a ``text`` column. Ids may be null or
duplicated. Other columns may have any name, but are overwritten by output columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
