"""Text corpus preprocessing for language model training.

Operators read the ``doc_id`` and ``text`` columns and ignore any others. Their array code is
pickled by value with each task, so executors need its dependencies but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
