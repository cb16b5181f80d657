"""Operators that prepare a text corpus for training language models.

Filtering      `toxicity`, `language`, `quality`, `lm_scoring`
Deduplication  `simhash`, `decontamination`, `periodic_runs`
Selection      `resampling`
Output         `bpe`, `word_bpe`, `token_files`, `sharding`, `warc`

`queries` applies each operator to the tables in a data directory. Nothing else in the library
depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that executors do not need it installed.
# This does not apply to broadcast variables, so they hold only arrays and built-in containers.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
