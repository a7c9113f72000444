"""Operators that prepare text, embeddings and conversations for training language models.

The rest of the library does not depend on this package. Its code is pickled by value and shipped with each job, so
executors need numpy, pyarrow, xxhash, tokenizers and sentencepiece installed, but not towerlake itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
