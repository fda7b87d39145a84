"""Text preprocessing for language-model training: filtering, deduplication, decontamination and tokenization.

Operators take DataFrames; ``jobs`` runs each of them on a directory of tables. A document table requires
``doc_id`` and ``text`` columns. Unless documented otherwise, all operators follow these conventions:

- Null text is treated as empty. Texts are never truncated, and memory use is proportional to a single text.
- Ids may be null or duplicated. Each input row is evaluated on its own text and produces its own output row.
- Extra columns are ignored regardless of their names; filters pass them through unchanged.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
