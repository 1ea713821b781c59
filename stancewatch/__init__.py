"""stancewatch: opinion tracking over social-media posts on Spark.

The library matches landed posts against a keyword watchlist, cleans and keys
them, scores polarity and subjectivity from lexicon tables, stores each post
once, and publishes vote-weighted approval per candidate by day, week and
month.  Everything is expressed as DataFrame / SQL / Structured Streaming
operations so that Catalyst plans the work and it scales with the cluster.

Sub-packages:

* ``sources``   - declared-schema readers, the insert-once post store, the
                  serving table and SQL view registration.
* ``functions`` - column expressions (tokens, texts, keys, dates, exact
                  rounding, labels).
* ``operators`` - DataFrame-to-DataFrame operators (search, posts, scoring,
                  approval, evaluation, monitoring).
* ``plans``     - end-to-end batch jobs built from the operators.
* ``streaming`` - the same jobs over landed files read as a stream.
* ``jobs``      - one function per published query, taking
                  ``(spark, tables_dir)``.
"""

__all__ = ["schemas", "session"]
