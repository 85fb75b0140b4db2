"""tickwise: moving statistics, screens and word counts for market trade feeds on Spark.

Operators are plain DataFrame functions built from Spark's own expressions;
most of them run unchanged on tables and on Structured Streaming inputs.
"""

__version__ = "0.1.0"
