"""ledgerline: event-stream analytics on Spark.

Operators are plain DataFrame functions that work the same on batch and
streaming DataFrames wherever Spark allows. They combine into two jobs:
incident statistics over a feed of police calls, and a live status board
for a metro network built from train arrivals, turnstile entries, weather
readings and the stop table.
"""

__version__ = "0.1.0"
