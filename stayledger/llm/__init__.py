"""Text corpus preparation for language-model training.

The rest of the library does not depend on this package. Its operators take documents as a DataFrame with
``doc_id`` and ``text``; ``queries`` applies each of them to a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
