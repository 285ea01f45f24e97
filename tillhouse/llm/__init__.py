"""Text preprocessing operators for language model training.

Each operator takes a DataFrame with ``doc_id`` (integer) and ``text`` columns. It reads no other
columns unless documented, so additional columns may have any name. Operators that decode text
replace invalid UTF-8 bytes with U+FFFD.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and executors only need its dependencies.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
