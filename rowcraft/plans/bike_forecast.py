"""Forecasting hourly bike rentals from weather and calendar.

A random forest is fitted by Spark on past records and saved as a Spark ML
model, so later records can be forecast without learning again:

    learn_demand(past, path)
    forecast = forecast_demand(load_demand_model(path), new_records)
"""

from __future__ import annotations

import os
import uuid

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.pipeline import Pipeline
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowcraft.plans.bikes import bike_records_clean_job
from rowcraft.sources.tables import result_path

COUNT = "RENTED_BIKE_COUNT"
WEATHER = ("TEMPERATURE", "HUMIDITY", "WIND_SPEED")
# Labels of the rental files in falling order of their numbers; other and missing labels are 0.
SEASONS = ("Summer", "Autumn", "Spring", "Winter")


def rental_day() -> F.Column:
    """The record's date, or null if it is not a calendar day written dd/MM/yyyy."""
    return F.when(F.col("Date").rlike("^[0-9]{2}/[0-9]{2}/[0-9]{4}$"), F.try_to_date("Date", "dd/MM/yyyy"))


def demand_features(records: DataFrame) -> DataFrame:
    """Add the model's inputs to rental records, none of them null.

    A missing measurement becomes a value that no measurement has, which a tree
    can tell apart. The count itself is no input.
    """
    season = F.coalesce(F.array_position(F.array(*map(F.lit, SEASONS)), F.trim("SEASONS")), F.lit(0))
    day = rental_day()
    inputs = {
        **{f"in_{name.lower()}": F.coalesce(F.nanvl(F.col(name).cast("double"), F.lit(None)), F.lit(-999.0))
           for name in WEATHER},
        "in_hour": F.coalesce("Hour", F.lit(-1)),
        "in_weekday": F.coalesce(F.weekday(day), F.lit(-1)),
        # Days from midsummer, so that spring and autumn weather look alike and no month is unseen.
        "in_midsummer": F.coalesce(F.abs(F.dayofyear(day) - 197), F.lit(-1)),
        "in_season": season,
        "in_holiday": (F.coalesce("HOLIDAY", F.lit("")) == "Holiday").cast("int"),
        "in_closed": (F.lower(F.coalesce("FUNCTIONING_DAY", F.lit(""))) == "no").cast("int"),
    }
    return records.withColumns({name: column.cast("double") for name, column in inputs.items()})


def learn_demand(past: DataFrame, path: str, trees: int = 30, depth: int = 5) -> PipelineModel:
    """Fit the model on rental records with a count and save it at ``path``."""
    rows = demand_features(past.withColumn("count", F.col(COUNT).cast("double")))
    inputs = [c for c in rows.columns if c.startswith("in_")]
    model = Pipeline(stages=[
        VectorAssembler(inputCols=inputs, outputCol="inputs"),
        RandomForestRegressor(featuresCol="inputs", labelCol="count", predictionCol="predicted", numTrees=trees,
                              maxDepth=depth, minInstancesPerNode=5, featureSubsetStrategy="0.7", seed=5),
    ]).fit(rows.select("count", *inputs))
    model.write().save(path)
    return model


def load_demand_model(path: str) -> PipelineModel:
    """A model saved by ``learn_demand``."""
    return PipelineModel.load(path)


def forecast_demand(model: PipelineModel, records: DataFrame) -> DataFrame:
    """Records with ``predicted``, the count that the model expects from their other columns."""
    return model.transform(demand_features(records)).select(*records.columns, "predicted")


def bike_demand_forecast_job(spark: SparkSession, data_dir: str, split: str = "2023-10-01") -> DataFrame:
    """Forecast the ``bike_feed`` records from the day ``split`` on, having learned from those before it.

    Records without a count or a readable date are left out. Without a past
    there is nothing to learn from and every forecast is 0.
    """
    records = bike_records_clean_job(spark, data_dir).where(F.col(COUNT).isNotNull() & rental_day().isNotNull())
    past = records.where(rental_day() < F.lit(split).cast("date"))
    later = records.where(rental_day() >= F.lit(split).cast("date"))
    chosen = ["Date", "Hour", "STATION", COUNT, "predicted"]
    if past.isEmpty():
        return later.withColumn("predicted", F.lit(0.0)).select(*chosen)
    path = os.path.join(result_path(spark, "bike_demand_model", data_dir), uuid.uuid4().hex)
    learn_demand(past, path)
    return forecast_demand(load_demand_model(path), later).select(*chosen)
