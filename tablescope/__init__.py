"""tablescope: warehouse profiling and batch data jobs on Spark DataFrames.

The package is organised by role:

* ``sources``   - readers, writers and catalog operations;
* ``functions`` - column expressions (splitting, case, percentages) and the
  SQL-callable functions;
* ``operators`` - reusable DataFrame transformations (profiles, top row per key,
  clustering, sketches);
* ``plans``     - the jobs themselves (fill-rate reports, metastore audits,
  word counts, loaders);
* ``streaming`` - Structured Streaming versions of the incremental jobs;
* ``jobs``      - one entry point per job taking ``(spark, data_dir)`` plus a
  command line for submitting them.
"""

__version__ = "0.4.0"
