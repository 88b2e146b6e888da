"""Brute-force reference implementations that compute each job's expected output in plain Python.

This package does not import the library. Each public function in the four modules below is named
after a job and takes a `model.ReferenceModel` of the source tables.
"""

from tests.brute_force import contacts, incremental, parties, preparation

EXPECTED = {
    name: function
    for module in (preparation, contacts, parties, incremental)
    for name, function in vars(module).items()
    if getattr(function, "__module__", None) == module.__name__
    and not name.startswith("_")
}
