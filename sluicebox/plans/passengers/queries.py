"""Passenger jobs that run on a dataset's ``passenger_lines`` table of raw manifest lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluicebox.operators.inference import infer_types
from sluicebox.plans.passengers.survival import predict_survival
from sluicebox.sources.datasets import read_dataset
from sluicebox.sources.reports import write_json
from sluicebox.workspace import Workspace
