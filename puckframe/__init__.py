"""puckframe: ice-hockey play-by-play analytics on Apache Spark.

The package turns nested game documents into typed play and shot tables,
derives geometry, rebound and power-play features, builds goal-rate reports
and team-versus-league shot maps, trains and evaluates expected-goal (xG)
models with MLlib, and scores live games with Structured Streaming.

Layout:

* ``sources``   - declared schemas, readers, validators and writers.
* ``functions`` - Column-level scalar functions (clock, geometry, bins).
* ``operators`` - DataFrame -> DataFrame operators composed by the jobs.
* ``plans``     - jobs that read the stored tables and return one result.
* ``streaming`` - the live polling pipeline on Structured Streaming.
"""

__version__ = "0.1.0"
