"""Location analytics on Spark: rank city zones as candidate sites for a new business.

Each layer builds on those listed before it:

- ``functions``: column expressions for text, rents, OSM tags and geometry.
- ``storage``: intermediate tables and published datasets.
- ``operators``: skew-tolerant joins, aggregations and graph algorithms.
- ``sources``: input tables and raw file readers.
- ``plans``: the analyses, implemented as DataFrame transformations.
- ``streaming``: streaming versions of the same cleaning and aggregation logic.
- ``jobs``: entry points that read a directory of tables and publish their results.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so that functions running in Python workers are serialized with their tasks.
# Executors then need only the libraries those functions call, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
