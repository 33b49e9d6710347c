"""Spark-native spam filtering: scan mail stores, clean text, train and apply
naive Bayes and TF-IDF classifiers, evaluate them, and write verdicts.

Subpackages:

- ``functions``: Column -> Column text functions (decoding, HTML, cleaning).
- ``sources``: folder scans, table readers, model storage.
- ``operators``: DataFrame -> DataFrame building blocks (language, Bayes,
  TF-IDF, evaluation, classifiers, verdicts).
- ``plans``: end-to-end jobs and named queries over a folder of tables.
- ``streaming``: drop-folder scoring with Structured Streaming.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
