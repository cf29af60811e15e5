"""Text corpus preparation for language-model training: extract, filter, deduplicate, mix, pack and shard.

Operators take DataFrames of documents (``doc_id``, ``text`` and, where documented, ``lang`` and
``source``). Unless its docstring says otherwise, every operator handles edge cases as follows:

* Null text is treated as empty, and texts are never truncated.
* Every input row is processed, including duplicates and rows with a null id.
* Empty input produces an empty result with the usual schema.
* Extra columns never affect a result. Operators that return whole rows pass them through, except that an
  added column replaces an existing one of the same name.

Nothing else in the library imports this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
