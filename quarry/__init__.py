"""quarry: log, text, tabular and model-fitting jobs expressed as Spark DataFrame plans.

Subpackages:

* ``sources``   -- readers for raw tables, text, CSV, LibSVM and dense-vector lines; sinks.
* ``functions`` -- column expressions (log grammar, tokenisers, passenger features, vector parsing).
* ``operators`` -- reusable DataFrame operators (keyed folds, total sort, sketches, scaling, models).
* ``plans``     -- end-to-end batch jobs, one function per job taking ``(spark, root)``.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
