"""itemflow: invoice line-item standardization as Spark jobs.

Invoice files land in a folder; each is decoded to text, its item lines are listed and embedded,
and every item is matched against a growing catalog of standardized names with an exact
nearest-neighbour join. Items the catalog does not know are named by a model and added to the
catalog, so that later files find them. Every stage is a DataFrame or Structured Streaming
operation; decoders and models are pluggable backends.
"""

__version__ = "0.1.0"
