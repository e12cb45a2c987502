"""Text corpus preparation for language-model training: extraction, scoring, dedup and mixing.

Operators take a DataFrame with ``doc_id`` and ``text`` and return it with columns added. They all
follow these conventions:

* Null text is treated as empty.
* ``doc_id`` may be null or duplicated. Documents are ordered by it, nulls last, and then by text
  hash. Rows that match on both are treated as one document and get the same result.
* Other columns pass through, but are overwritten if an added column has the same name.
* Empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
