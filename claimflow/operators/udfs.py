"""User functions: a vectorized scalar function and a named user aggregate.

Both run as Arrow-batched pandas functions. The aggregate is algebraic (a
sum), so it is applied per (group, input partition) first and the partial
results are summed: no group's rows are ever gathered into one task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType


@pandas_udf(DoubleType())
def paid_ratio_udf(paid: pd.Series, billed: pd.Series, factor: pd.Series) -> pd.Series:
    """paid / billed x factor, rounded to 4 decimals half away from zero.

    NULL when either amount is NULL or billed is 0.
    """
    p = paid.astype("float64")
    b = billed.astype("float64")
    ratio = (p / b.where(b != 0)) * factor.astype("float64")
    scaled = ratio * 1e4
    rounded = np.trunc(scaled + np.copysign(0.5, scaled)) / 1e4
    return pd.Series(rounded, index=paid.index).where(ratio.notna())


def paid_ratio(lines: DataFrame, factor: float = 1.0) -> DataFrame:
    return lines.select("dw_record_id",
                        paid_ratio_udf(F.col("rev_paid_amt"), F.col("rev_billed_amt"),
                                       F.lit(factor)).alias("paid_ratio"))


def make_sum_above(threshold: float = 500.0):
    @pandas_udf(DoubleType())
    def sum_above(values: pd.Series) -> float:
        v = values.astype("float64")
        return float(v[v > threshold].sum())
    return sum_above


def register_sum_above(spark: SparkSession, name: str = "sum_above_500",
                       threshold: float = 500.0):
    """Register the threshold sum as a named user aggregate."""
    return spark.udf.register(name, make_sum_above(threshold))


def sum_above_by_group_sql(spark: SparkSession, fills: DataFrame, key: str = "ins_emp_group_id",
                           value: str = "rev_paid_amt", name: str = "sum_above_500",
                           view: str = "rx_fills_for_udaf") -> DataFrame:
    """Apply the registered aggregate per group from SQL.

    The inner query applies it per (group, input partition); the outer query
    adds the partial sums, so a hot group is spread over the input's tasks.
    """
    register_sum_above(spark, name)
    fills.select(key, value, F.spark_partition_id().alias("_part")).createOrReplaceTempView(view)
    return spark.sql(f"""
        SELECT {key}, CAST(SUM(part_sum) AS DOUBLE) AS paid_above_500
        FROM (SELECT {key}, _part, {name}({value}) AS part_sum
              FROM {view} GROUP BY {key}, _part) AS partials
        GROUP BY {key}
    """)
