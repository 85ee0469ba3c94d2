"""Text corpus preprocessing for language model training.

Operators take a DataFrame with ``doc_id`` (bigint) and ``text`` columns. They select those columns
by name and build a new result, so extra columns never cause name collisions. Operators that filter
a corpus pass extra columns through unchanged. Null text is treated as empty, texts are never
truncated, and empty input produces an empty result with the usual schema.

Spark strings can contain invalid UTF-8, as crawled text often does. Operators that compare words
or texts bytewise preserve those bytes; operators that need characters decode them as U+FFFD.

``queries`` applies each operator to a directory of tables. Nothing outside this package imports it.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
