"""Operators that turn raw documents, web pages and embeddings into training data.

Documents are rows with ``doc_id`` and ``text``, pages have ``page_id``, ``url`` and ``html``, and
embeddings have ``vec_id``, ``embedding`` and ``label``. Other columns may have any names.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so the library does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
