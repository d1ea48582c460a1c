"""cgmspark: continuous glucose monitoring analytics on Apache Spark.

The package turns raw CGM / insulin-pump exports into a typed readings table and
computes per-subject and cohort results from it as ordinary Spark DataFrames:
validation and ingest, time-in-range metrics, low-glucose episodes, daily
profiles, cohort statistics, model training and scoring, text summaries,
retrieval, FHIR export, and streaming jobs over a live sensor feed.

Every public function takes DataFrames (or a SparkSession and paths) and
returns a DataFrame; nothing is collected to the driver except small,
size-checked lookup tables and fitted-model parameters.
"""

from cgmspark.constants import THRESHOLDS, Thresholds

__all__ = ["THRESHOLDS", "Thresholds"]
