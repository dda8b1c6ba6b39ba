"""Preparation of text corpora for training language models.

Each module holds one operation over a table of documents (or chat turns):
mixing sources, toxicity and quality models, personal data and secrets,
near-duplicates, benchmark contamination, license texts, outliers and chat
formatting.  Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Worker functions travel by value, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
