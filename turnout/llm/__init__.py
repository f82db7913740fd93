"""Text preprocessing for language model training: filtering, deduplication, mixing and encoding.

Documents have an integer `doc_id` and a `text` column, which is always read in full. Operators that
*add* columns preserve every input row, including duplicates and rows with null ids. They overwrite
input columns of the same name and pass all other columns through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
