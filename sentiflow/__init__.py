"""Sentiment classification and word monitoring for text streams, on Spark.

The package loads and cleans labelled text, turns it into features (tokens,
lemmas, bigrams, counted or hashed terms), trains and evaluates logistic,
decision-tree and perceptron classifiers with MLlib, and applies saved models
to tables and to Structured Streaming line streams while keeping running word
rankings.

Sub-packages:

* ``functions`` - column expressions (tokenizers, normalizers, hash split).
* ``sources``   - table readers, CSV parsing, the replayable line stream.
* ``operators`` - DataFrame-to-DataFrame steps (cleaning, splits, vocabulary,
  vectors, counting, ranking, per-second batches, lemmas).
* ``plans``     - MLlib pipelines, presets and the end-to-end batch jobs.
* ``streaming`` - the running word count and the stream scoring jobs.
"""

__version__ = "0.1.0"
