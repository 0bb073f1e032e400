"""postline: social-post analytics on Spark.

Posts arrive as JSON messages on a bus. They are decoded into a bronze layer,
translated into English in silver and labelled with sentiment, emotion and
topic in gold. Dashboards read per-author and per-minute counts from those
layers, and a batch job builds a mention graph with a user dimension.

Every job is a DataFrame, SQL or Structured Streaming plan: nothing is pulled
through the driver, and the same functions serve batch and streaming input
wherever Spark allows it.
"""

__version__ = "0.1.0"
