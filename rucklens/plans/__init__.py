"""Named queries and the workflows used by the CLI.

Each subpackage's ``queries`` module has functions that take a session and an input directory (see
:class:`rucklens.sources.inputs.Inputs`). The ``.sql`` files beside it are simple reference
implementations of the same queries, and the tests compare the two.
"""
