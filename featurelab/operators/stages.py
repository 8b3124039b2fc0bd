"""Pipeline stages: the trailing rate as a savable, reloadable ``pyspark.ml`` Transformer."""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from featurelab.operators.rates import rolling_rate


class RollingRate(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Trailing rate Σnumerator / Σdenominator over each entity's previous ``days`` days.

    One output row per (entity, event) whose frame is not empty: entity,
    event, date and ``outputCol``.  ``days`` changes only the frame length.
    """

    entityCol = Param(Params._dummy(), "entityCol", "entity column", TypeConverters.toString)
    eventCol = Param(Params._dummy(), "eventCol", "event column", TypeConverters.toString)
    dateCol = Param(Params._dummy(), "dateCol", "date column", TypeConverters.toString)
    numeratorCol = Param(Params._dummy(), "numeratorCol", "numerator column", TypeConverters.toString)
    denominatorCol = Param(Params._dummy(), "denominatorCol", "denominator column", TypeConverters.toString)
    days = Param(Params._dummy(), "days", "frame length in days", TypeConverters.toInt)
    outputCol = Param(Params._dummy(), "outputCol", "output column", TypeConverters.toString)

    @keyword_only
    def __init__(self, entityCol="batter", eventCol="game_id", dateCol="local_date", numeratorCol="hit",
                 denominatorCol="at_bat", days=100, outputCol="rolling_ba"):
        super().__init__()
        self._setDefault(entityCol="batter", eventCol="game_id", dateCol="local_date", numeratorCol="hit",
                         denominatorCol="at_bat", days=100, outputCol="rolling_ba")
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        g = self.getOrDefault
        return rolling_rate(dataset, g(self.entityCol), g(self.dateCol), g(self.numeratorCol),
                            g(self.denominatorCol), g(self.days), event=g(self.eventCol), out=g(self.outputCol))
