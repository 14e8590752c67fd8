"""tallyloom: counting, cleaning, ordering and laying out large batch datasets on Spark.

The library is a set of ``DataFrame -> DataFrame`` functions built from Spark's
own column expressions, plus a few end-to-end jobs composed from them:

* ``functions`` - column expressions (tokenizer, fixed-width weather fields,
  strict integer parsing, record rendering).
* ``sources``   - readers and writers: text folders, tab-separated person
  records, fixed-width weather records, SequenceFiles, key/value text.
* ``operators`` - aggregation, de-duplication, routing, range and hash layout,
  global ordering with positions, sketches, time-series statistics.
* ``plans``     - the jobs and reports, each a function of a SparkSession and
  the folder that holds the input tables.
* ``streaming`` - Structured Streaming versions of the counting and cleaning
  jobs with checkpointed state.
"""

__version__ = "0.1.0"
