"""tessera: web-shop analytics on Spark DataFrames and Structured Streaming.

Sub-packages:

* ``sources``   - readers for the raw inputs (text lines, edge lists, CSV, parquet tables,
                  file, socket, message-queue and custom replayable streams) and sinks.
* ``functions`` - column expressions: log-line parsing, tokenizing, text lengths,
                  labelled-point parsing.
* ``operators`` - DataFrame -> DataFrame building blocks: rankings, window counts,
                  graph algorithms, feature encoding, model scoring.
* ``plans``     - whole batch jobs over a folder of tables, one function per job.
* ``streaming`` - whole Structured Streaming jobs with checkpointed, restartable state.
* ``llm``       - preparing text for language models; nothing else imports it.
"""

__version__ = "0.1.0"
