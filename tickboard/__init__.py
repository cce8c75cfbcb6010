"""Exchange-rate reports, boards, live views and feed analytics on Apache Spark."""

import sys

from pyspark import cloudpickle

from tickboard.settings import LONDON, NEW_YORK, TOKYO, Market, ReportSpec

__all__ = ["LONDON", "NEW_YORK", "TOKYO", "Market", "ReportSpec"]

# Serialize task functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
