"""Prepare text corpora for language-model training: filter, deduplicate, tokenize and shard.

Operators take a DataFrame with an integer ``doc_id`` and a string ``text``. Unless documented
otherwise, they preserve all input rows and columns and add their output columns, replacing any
input column with the same name. Empty input produces empty output.

Texts are never truncated or split across tasks. A very long text is processed by a single task,
in time linear in its length and with memory usage tens of times its size.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
