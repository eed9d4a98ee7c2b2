"""Corpus preparation for language model training: filtering, deduplication, scrubbing, tokenization and sharding.

Operators take DataFrames of documents (``doc_id``, ``text``) or pages (``page_id``, ``url``, ``html``). Those that
return their input rows preserve all other columns, unless an output column of the same name overwrites one.
"""

from pyspark import cloudpickle

import lapsewatch

# Serialize library code with each task, so the package does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(lapsewatch)
