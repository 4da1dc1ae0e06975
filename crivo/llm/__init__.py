"""Text corpus preparation for language model training.

- Scoring and filtering: ``lm_scoring``, ``perplexity_filter``, ``toxicity``, ``quality_rules``,
  ``url_filter``.
- Similarity: ``jaccard_join``, ``fingerprints``, ``top_k``.
- Repetition: ``periodic_runs`` within a document, ``prefix_trie`` across conversations.
- Corpus layout: ``mixing``, ``sharding``, ``packing``.

All document operators follow the same input conventions. They read only the columns they name, so
extra columns never cause name collisions. Rows with a null ``doc_id`` are ignored, null text is
treated as empty, a null language or source forms its own group, text is never truncated, and empty
input produces empty output. Each operator documents how it handles ties and duplicate rows.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
