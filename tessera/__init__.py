"""tessera: Spark-native data preparation, feature selection, model training and evaluation.

Every operator is a function from DataFrame to DataFrame (or to a small fitted table).
Jobs in :mod:`tessera.plans` compose them end to end over stored tables.
"""

__version__ = "0.1.0"
