"""Text corpus preprocessing for language model training.

Document operators take a DataFrame with an integer `doc_id` and a `text` column. They read no other
columns, so extra columns cannot cause name collisions. Empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
