"""Column functions and the generic grouped aggregate."""

import datetime as dt

import pandas as pd
from pyspark.sql.functions import pandas_udf
from chronopaie.operators.aggregate import grouped


def one(spark, expr, value, schema):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("v")).first().v


def test_grouped_by_name_and_by_function(spark):
    df = spark.createDataFrame([(1, 2.0), (1, 4.0), (2, 5.0), (None, 7.0)], "k BIGINT, v DOUBLE")
    by_name = {r.k: r.v for r in grouped(df, "k", "v", "mean").collect()}
    assert by_name == {1: 3.0, 2: 5.0}

    @pandas_udf("double")
    def spread(v: pd.Series) -> float:
        return float(v.max() - v.min())

    by_udf = {r.k: r.v for r in grouped(df, ["k"], ["v"], spread).collect()}
    assert by_udf == {1: 2.0, 2: 0.0}
