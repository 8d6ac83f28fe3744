"""Serialization support for the Python helpers that run on executors."""

import sys

from pyspark import cloudpickle


def register_pickle_by_value(module_name: str) -> None:
    """Pickle the module's functions and classes by value, so executors need not import it."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
