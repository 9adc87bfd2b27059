"""Local workers could import the library, so the tests make sure that no task relies on that."""

from types import FunctionType, ModuleType

import pytest
from pyspark.cloudpickle import CloudPickler


@pytest.fixture(autouse=True)
def tasks_carry_their_code(monkeypatch):
    """Fail if a task refers to a part of the library by name instead of bringing it along."""
    reducer = CloudPickler.reducer_override

    def checked(pickler, value):
        reduced = reducer(pickler, value)
        if reduced is NotImplemented and isinstance(
            value, FunctionType | ModuleType | type
        ):
            module = getattr(value, "__module__", None) or value.__name__
            assert not module.startswith(
                "vitalstar"
            ), f"A task would have to import {value}"
        return reduced

    monkeypatch.setattr(CloudPickler, "reducer_override", checked)
