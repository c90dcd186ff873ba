"""Clean, deduplicate and tokenize a text corpus for language-model training.

Nothing else in the library imports this package.
"""

from pyspark import cloudpickle

import moodmill

# Pickle the library by value so it ships with each task and need not be installed on the executors.
cloudpickle.register_pickle_by_value(moodmill)
