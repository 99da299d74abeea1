"""tempora: windowed analytics over event topics, built on Spark DataFrames.

The package turns landed (or live) topic logs into typed events, sums and
counts them over tumbling, sliding and session windows in event time or
arrival time, applies watermark rules for late data, keeps running counts,
and renders the results as JSON messages or text reports.

Layout:
    sources    -- topic readers and writers (parquet landing folders, Kafka)
    functions  -- column expressions: UTF-8 decoding, strict JSON, formatting
    operators  -- DataFrame -> DataFrame transforms (ingest, windows, order)
    plans      -- complete queries over a folder of topic tables
    streaming  -- Structured Streaming jobs built from the same operators
"""

__version__ = "0.1.0"
