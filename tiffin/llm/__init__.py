"""Operations for preparing language-model training text: near-duplicate and
repeated-passage removal, benchmark decontamination, URL rules, licence scans,
text classifiers and subword encoding."""

import sys

from pyspark import cloudpickle

# Functions of this package travel inside each job, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
