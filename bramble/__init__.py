"""bramble: marketing and content analytics as Spark DataFrame jobs.

The library is organised by layer:

* ``bramble.sources``   - fixed-schema readers for the input tables and
  delimited-text sinks that round-trip exactly.
* ``bramble.functions`` - column expressions (time, media transforms, text,
  scoring) that stay inside whole-stage code generation.
* ``bramble.operators`` - reusable DataFrame operators: de-duplication,
  latest-row-by-key, skew-safe ordered scans, global numbering, top-k,
  grouped least squares, logistic regression, linear SVM, Gram-matrix SVD,
  HTML extraction and seeded sampling.
* ``bramble.plans``     - the analytics jobs themselves (conversion, media
  response, additive model, article extraction, content and collaborative
  recommenders, margin classifier, word count).
* ``bramble.streaming`` - Structured Streaming versions of the incremental
  jobs, restartable from a checkpoint.
"""

__version__ = "0.1.0"
