"""Operators that turn a raw text corpus into training data for language models.

Each takes a DataFrame with a ``text`` column and, if it compares or orders documents, an integer
``doc_id``. Unless documented otherwise, all operators follow these rules:

* Null text is treated as an empty string, and long texts are never truncated.
* Each input row produces one output row, so duplicate rows get identical results and empty input
  produces empty output.
* Documents are ordered by ``doc_id``, nulls last. Different texts with the same id are distinct
  documents, ordered by a hash of the text.
* Other columns pass through, unless overwritten by a result column of the same name.

Nothing else in ``siptally`` depends on this package.
"""

import sys

from pyspark import cloudpickle

from siptally import session

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(session)
