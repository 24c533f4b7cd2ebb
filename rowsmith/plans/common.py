"""Helpers shared by the batch jobs: output folders, run databases and side-count reports."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession

from rowsmith.session import fresh_path
from rowsmith.sources.catalog import ensure_database

log = logging.getLogger("rowsmith")

# Side counts of the most recent run of each job (such as orphan or dropped lines). The values
# are observations: they are filled in when the job's result is computed.
OBSERVATIONS: dict[str, Observation] = {}


# Side outputs of the most recent run of each job (rejected or orphan rows), by job and name.
SIDE_OUTPUTS: dict[str, DataFrame] = {}


class Unreconciled(RuntimeError):
    """Raised when a job's outputs do not account for every input row."""


def keep_side_output(job: str, name: str, rows: DataFrame) -> DataFrame:
    SIDE_OUTPUTS[f"{job}.{name}"] = rows
    return rows


def output_path(spark: SparkSession, job: str, out: str | None) -> str:
    """``out`` when given, else a fresh folder for this run under the shared folder."""
    return out or fresh_path(spark, job)


def computed_once(df: DataFrame, path: str) -> DataFrame:
    """Store ``df`` as Parquet and return the stored copy, for results that feed several outputs."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_database(spark: SparkSession, label: str) -> str:
    """Create a database unique to this run, stored under the shared folder, and return its name."""
    name = f"rowsmith_{label}_{uuid.uuid4().hex[:10]}"
    ensure_database(spark, name, fresh_path(spark, f"warehouse-{label}"))
    return name


def trade_database(spark: SparkSession, name: str = "trade") -> str:
    """The lasting database of the trade tables, created under the shared folder when absent."""
    if not spark.catalog.databaseExists(name):
        ensure_database(spark, name, fresh_path(spark, f"warehouse-{name}"))
    return name


def keep_observation(job: str, observation: Observation) -> Observation:
    OBSERVATIONS[job] = observation
    return observation


def report(job: str, **counts: object) -> None:
    log.info("%s: %s", job, ", ".join(f"{k}={v}" for k, v in counts.items()))
