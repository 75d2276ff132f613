"""Text corpus preparation for language model training.

Documents are rows with an integer ``doc_id`` and a ``text``; pages have ``page_id``, ``url`` and
``html``. Every operator selects its input columns first to avoid column name collisions, and treats
null text as an empty string. Texts are always processed in full.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
