"""Rugby match-event and server-health analytics on Apache Spark.

* :mod:`rucklens.functions` defines the domain rules as Column expressions.
* :mod:`rucklens.operators` provides DataFrame transformations.
* :mod:`rucklens.sources` reads inputs and manages stored tables.
* :mod:`rucklens.streaming` updates results incrementally from streams.
* :mod:`rucklens.plans` combines these into named jobs over an input directory.
"""

__version__ = "0.1.0"
