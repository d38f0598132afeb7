"""verbaspark: text analytics and binary classification as Spark jobs.

The package turns raw social posts, statements, news articles and sensor
readings into cleaned tokens, lexicon sentiment, TF-IDF and word-vector
features, MLlib classifiers compared by ROC AUC, and LDA topics.  Everything
is expressed with the DataFrame API so that Catalyst plans it and the work is
spread over the cluster:

* ``functions``  -- Column -> Column expressions (text cleaning, hashing,
  Porter stemming, tone).
* ``operators``  -- DataFrame -> DataFrame building blocks (lexicon filters,
  sentiment, features, evaluation, models, topics, validation, curation,
  sketches).
* ``sources``    -- reading tables and CSV files with declared schemas.
* ``plans``      -- the end-to-end jobs, one function per report.
* ``streaming``  -- Structured Streaming jobs over arriving files.
"""

__version__ = "0.1.0"
