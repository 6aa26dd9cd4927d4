"""Billing policy, column types and where jobs keep their shared files."""

from __future__ import annotations

import hashlib
import tempfile
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import DecimalType

# Exact decimal types: money and days never pass through floating point.
DAYS = DecimalType(9, 2)
FAMILY_DAYS = DecimalType(18, 2)
MONEY_IN = DecimalType(12, 4)
MONEY_OUT = DecimalType(18, 6)

# The columns that place a row in one provider's billing month.
SCOPE = ("provider_id", "billing_month")

# Forecast categories, in the order the risk rule tests them.
NOT_ENOUGH_INFO = "Not enough info"
SURE_BET = "Sure bet"
NOT_MET = "Not met"
AT_RISK = "At risk"
ON_TRACK = "On track"
CASE_EXPIRED = "Case expired"
RISK_CATEGORIES = (NOT_ENOUGH_INFO, SURE_BET, ON_TRACK, AT_RISK, NOT_MET)
ALL_CATEGORIES = RISK_CATEGORIES + (CASE_EXPIRED,)

SCENARIOS = ("min", "potential", "max")


@dataclass(frozen=True)
class Policy:
    """Subsidy rules that a state could tune.

    threshold: share of approved days a family must attend for approved days to be paid.
    min_elapsed: share of the month that must have passed before risk is judged.
    part_below, full_from_part_above, two_full_from, max_hours: visit-length cut-offs in hours.
    """

    threshold: float = 0.495
    min_elapsed: float = 0.5
    part_below: float = 5.0
    long_part_above: float = 12.0
    two_full_from: float = 17.0
    max_hours: float = 24.0


DEFAULT_POLICY = Policy()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job state (``spark.checkpoint.dir``).

    Jobs that cut lineage or keep state across runs write only below this folder, so
    that every executor and a restarted driver see the same files. On a cluster it
    must be configured. A single-machine session without one gets a fresh local
    folder, since there every task shares the driver's disk.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        jvm_dir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if jvm_dir.isDefined():
            path = jvm_dir.get()
    if not path and spark.sparkContext.master.startswith("local"):
        path = tempfile.mkdtemp(prefix="carecast-")
        spark.sparkContext.setCheckpointDir(path)
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder that all executors share")
    return path.rstrip("/")


def job_dir(spark: SparkSession, job: str, tables_dir: str) -> str:
    """Where a named job keeps its outputs and state for one set of input tables."""
    tag = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/carecast/{job}/{tag}"
