"""tessera: composable PySpark operators for labelled grids, uploaded number files,
keyed tick streams and key/value message publishing.

Every operator is a plain function from DataFrame to DataFrame (or Column to Column),
so it composes with ``df.transform`` and stays inside Catalyst's optimiser.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# The few Python callbacks (grid region search, stream state functions) are shipped to
# executors by value, so Python workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
