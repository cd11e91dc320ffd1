"""Serialization of the library's Python task functions for executors."""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def register_pickle_by_value(module_name: str) -> None:
    """Pickle the module's functions by value, so they are serialized with the tasks that use them.

    Executors then do not need this library installed. Task functions may only depend on library
    modules that are also registered.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
