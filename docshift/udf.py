"""Shipping this package's Python task code to the workers by value.

Python functions used inside tasks are pickled by reference to their module
by default, which needs the package installed on every worker.  Modules
holding such functions register here so their code travels with the task.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
