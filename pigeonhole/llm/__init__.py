"""Operators that turn a crawl into training data: filter, deduplicate, mix, pack, shard and score.

Documents are rows with an integer `doc_id` and a `text` column. The rest of the library does not
depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle helpers by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
