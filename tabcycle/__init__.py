"""tabcycle: the life cycle of tabular models as Spark DataFrame operators.

Land raw batches, deduplicate and clean them, build features, decide whether
to retrain, train and evaluate models, promote champions, score in batch
or as a stream, and monitor the results. Every operator is a lazy
``DataFrame -> DataFrame`` transformation; only decision rows, level lists
and model parameters ever reach the driver.
"""

__all__ = ["context"]
