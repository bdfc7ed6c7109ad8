"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with ``doc_id`` (an integer) and ``text``; some also read
``lang`` and ``source``. Extra columns may have any name. Operators that return documents pass
those columns through unchanged, while operators that return analysis results drop them.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need its dependencies installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
