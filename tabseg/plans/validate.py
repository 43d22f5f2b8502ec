"""Check clustering job requests before any job starts.

Checks, first failure wins: the algorithm is exactly ``GMM`` or ``KMeans``;
``k`` is at least 2; the target (if given) names a column of the table; at
least one feature remains (a numeric with a present value, or a categorical
that passes the cardinality rule).  Only schemas and per-table counts are
read: one aggregation per distinct table in the requests.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tabseg.operators import profile
from tabseg.operators.cluster import ALGORITHMS
from tabseg.operators.roles import categorical_columns, column_roles, numeric_columns


@dataclass(frozen=True)
class JobRequest:
    request_id: int
    table: str
    algorithm: str
    k: int
    target: str | None


def has_usable_column(df: DataFrame, target: str | None, max_ratio: float = profile.DEFAULT_MAX_RATIO) -> bool:
    roles = column_roles(df.schema, target)
    nums, cats = numeric_columns(roles), categorical_columns(roles)
    n_rows, moments = profile.numeric_moments(df, nums)
    if any(not m.all_missing for m in moments.values()):
        return True
    if not cats or n_rows == 0:
        return False
    card = profile.cardinality(profile.distinct_levels(df, cats), n_rows, max_ratio)
    return card.where("kept").limit(1).count() > 0


def check_request(req: JobRequest, df: DataFrame, usable: dict) -> str:
    if req.algorithm not in ALGORITHMS:
        return "unknown algorithm"
    if req.k < 2:
        return "k below 2"
    if req.target is not None and req.target not in df.columns:
        return "no such target"
    key = (req.table, req.target)
    if key not in usable:
        usable[key] = has_usable_column(df, req.target)
    if not usable[key]:
        return "no usable column"
    return "ok"


def validate_requests(spark: SparkSession, requests: list[JobRequest], tables: dict[str, DataFrame]) -> DataFrame:
    """``(request_id, accepted, reason)`` for every request."""
    usable: dict = {}
    rows = []
    for req in requests:
        reason = check_request(req, tables[req.table], usable)
        rows.append((req.request_id, reason == "ok", reason))
    return spark.createDataFrame(rows, "request_id int, accepted boolean, reason string")
