"""missive: Spark-native analytics for mailing-list archives and text.

The package turns raw mail archives, text lines and line streams into the
tables a mailing-list team reports on: monthly activity per sender, the
weighted reply graph, TF-IDF keywords, word counts and their streaming
counterparts.  Every job is a DataFrame plan that Catalyst optimises; the
few places that need Python run as Arrow-batched pandas functions inside
Spark tasks.

Layout:

* ``functions``  column expressions shared by all jobs (month, address,
  own text, tokenizers, stop words).
* ``sources``    readers and writers: parquet tables, delimited archive
  files, text lines and the tuple-text sink.
* ``operators``  DataFrame -> DataFrame building blocks (counts, reply
  pairs, TF-IDF, graph algorithms, sketches, models).
* ``plans``      end-to-end batch jobs that read a folder of tables.
* ``streaming``  Structured Streaming jobs with checkpointed state.
"""

__version__ = "0.1.0"
