"""Files, CSV fields and feed bodies that a careless reader would lose or change."""

import pytest

from prepkit.operators.graph import connected_components
from prepkit.plans import  jobs


def test_outcome_tables_exist_without_rows(spark, tmp_path):
    jobs.split_outcome(spark.createDataFrame([], "id long, valid boolean"), str(tmp_path / "out"), "valid")
    assert jobs.read_outcomes(spark, str(tmp_path / "out")).count() == 0


def test_a_long_chain_is_one_component(spark):
    chain = spark.range(40).selectExpr("id AS src", "id + 1 AS dst")
    assert connected_components(chain, spark.range(42)).groupBy("comp").count().count() == 2
