"""Operators that turn a table of documents into training data for language models.

A document table has an integer ``doc_id`` and a ``text``. Every operator reads whole texts and
accepts null and duplicate IDs, null and empty texts, and an empty table; its docstring gives the
result in each case. Operators that add columns overwrite input columns of the same name and
preserve all others, whatever their names.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
