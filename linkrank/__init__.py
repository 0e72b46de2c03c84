"""Link analysis over revision histories on Spark.

The package rebuilds a page graph as it stood at any cutoff instant from a
revision feed or a raw multi-line revision dump, ranks the pages with an
iterative PageRank, saves and resumes rank state as text, and counts words in
text corpora.  Every operation takes and returns DataFrames and runs on
Spark's built-in expressions, so Catalyst plans the work and the same code
runs on a laptop or a large cluster.

Subpackages:

* ``functions``  column expressions: strict ISO 8601 times, tokenisers,
  link cleaning and number parsing;
* ``sources``    readers and writers for the text formats (dumps, rank
  state, ranks, word counts, plain text) and Parquet tables;
* ``operators``  DataFrame operators: snapshots, link graphs, PageRank,
  word counts, activity reports, sketches;
* ``plans``      end-to-end jobs (dump to ranks, resume, run requests,
  word count) and the named query catalog;
* ``streaming``  Structured Streaming versions of the snapshot, word count,
  daily edit counts and rank refresh.
"""

__version__ = "0.1.0"
