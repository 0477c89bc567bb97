"""Football match analytics on Spark: player scores from event archives and live feeds."""

import sys

from pyspark import cloudpickle

from matchlytics.rules import Profile
from matchlytics.session import build_session

__all__ = ["Profile", "build_session"]

# Serialise the library's functions with each task, so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
