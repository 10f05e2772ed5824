"""Preparing a text corpus for language-model training.

Each module holds one operator on DataFrames; :mod:`linkrank.llm.jobs` applies
them to the tables of a folder.  Nothing else in the library imports this
package.
"""

import sys

from pyspark import cloudpickle

# Executors need no copy of this package: its functions travel with each job.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
