"""Text preprocessing for language models: deduplication, filtering, search, archives and mixing.

The rest of the library does not import this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's task code by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
