"""Text corpus preprocessing for language model training.

Each operator has its own module and accepts any DataFrame with the required columns.
``queries`` applies them to the corpus tables. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize Python worker helpers with their tasks so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
