"""potluck: cluster short, list-like text (ingredient lists, product baskets) on Spark.

The package ingests recipe rows from CSV files and JSON messages, cuts
message streams into count-or-age batches, cleans ingredient text with
built-in Spark expressions, builds TF-IDF or Word2Vec features, trains
k-means and bisecting k-means models on growing slices of the data, and
scores tables and streams with the saved models.

Subpackages:

- ``functions``: column expressions (text cleaning, JSON decoding, vectors);
- ``sources``: readers and writers (CSV, JSON messages, batch files);
- ``operators``: DataFrame-to-DataFrame building blocks (features,
  clustering, silhouette, batching, slices, sketches);
- ``plans``: end-to-end jobs over a folder of tables;
- ``streaming``: Structured Streaming jobs.
"""

import sys

from pyspark import cloudpickle as _cloudpickle

__version__ = "0.1.0"

# Functions that run in Python workers (grouped pandas steps, the streaming
# state function) are shipped with the job by value, so executors need no
# installed copy of this package.
_cloudpickle.register_pickle_by_value(sys.modules[__name__])
