"""Operators that turn raw documents and web pages into training data for language models.

Unless an operator documents otherwise, null text is treated as empty, text is not truncated, each
input row produces one output row (including duplicates), empty input produces empty output, and
extra columns are ignored.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
