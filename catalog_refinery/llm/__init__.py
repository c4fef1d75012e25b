"""Operators that turn a crawled text corpus into training data.

Each module holds one operator with its own DataFrame interface; ``queries`` binds
them to the tables of a data folder.  Nothing outside this package imports it.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the Python workers by value, so that no worker has to import it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
