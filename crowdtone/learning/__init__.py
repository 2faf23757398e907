"""Models fitted with Spark ML: classifiers, lexicon refits, author segments and themes."""
