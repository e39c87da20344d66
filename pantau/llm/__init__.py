"""Jobs that prepare text corpora for language-model training.

Every module holds one operation on a table of documents (``doc_id``, ``text``)
or web pages, and a function of (spark, root) that runs it over the tables
stored under ``root``. Nothing outside this subpackage imports it.
"""

import sys

from pyspark import cloudpickle

# Functions that run inside tasks travel by value, so executors need not have
# this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
