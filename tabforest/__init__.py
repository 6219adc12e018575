"""tabforest: grading wine samples with random forests on Spark.

Landed delimited files are parsed, checked and typed (``sources``,
``functions``, ``operators.coerce``), profiled and resampled
(``operators.profile``, ``operators.sampling``), used to train, tune, save
and publish MLlib random forests (``operators.training``,
``operators.forest``, ``operators.publish``), and scored in batches or as
they arrive (``plans``, ``streaming``), with accuracy and micro-F1 from
confusion counts (``operators.metrics``).
"""

__version__ = "0.1.0"
