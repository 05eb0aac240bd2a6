"""Analytics and answer prediction for learner answer logs, on Apache Spark.

An answer log has one row per submitted answer: which student attempted which question, when, and
whether the answer was correct. ``plans`` contains the built-in jobs; they are composed from the
DataFrame ``operators``, ``models`` and ``streaming`` queries, which can be used on their own.
"""

__version__ = "0.3.0"
