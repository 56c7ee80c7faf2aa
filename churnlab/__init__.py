"""churnlab: predict yes/no outcomes from labelled tables with Spark.

The package profiles a labelled table, encodes its features, makes repeatable
splits, trains and tunes gradient-boosted trees, compares models by ROC AUC and
scores new records in batch or as a stream.  Every step is a function that takes
and returns DataFrames, with fitted state kept in stock Spark ML models.
"""

from churnlab.spec import CUSTOMER_SPEC, FeatureSpec

__all__ = ["CUSTOMER_SPEC", "FeatureSpec"]
