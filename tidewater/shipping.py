"""Ship Python task code with the job.

Operators that run Python on executors (``mapInPandas``, ``applyInPandas``,
state handlers) register their module here, so the functions travel pickled
by value and executors need not have this package installed or on their path.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
