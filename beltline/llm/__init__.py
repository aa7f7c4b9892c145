"""Text corpus preparation for language model training: filtering, deduplication and packing.

Each operator documents the DataFrame columns it expects, usually ``doc_id`` and ``text``.
See ``README.md`` in this directory for an overview.
"""

import sys

from pyspark import cloudpickle

from beltline.operators import joins
from beltline.sources import storage

# Pickle task code and the helper modules it references by value, so that executors do not need
# the package installed.
for _module in (sys.modules[__name__], joins, storage):
    cloudpickle.register_pickle_by_value(_module)
