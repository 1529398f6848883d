"""Operations on text corpora for training language models.

Every operator takes a DataFrame of documents (``doc_id``, ``text`` and any other
columns) and returns a narrow DataFrame keyed by ``doc_id``, so that columns of the
input never clash with its own. The functions that run on Python workers travel by
value: executors need numpy, pyarrow, xxhash and tokenizers, not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
