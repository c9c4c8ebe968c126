"""Text preprocessing for model training: extraction, filtering, deduplication and mixing.

Operators read the ``doc_id`` and ``text`` columns and ignore all others, regardless of name.
Operators that compare documents handle null or duplicate IDs as described in
:func:`tierhouse.llm.documents.deduplicate_by_id`.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need numpy and Arrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
