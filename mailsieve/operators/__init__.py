"""DataFrame -> DataFrame building blocks: language, naive Bayes, TF-IDF, evaluation, classifiers, verdicts."""
