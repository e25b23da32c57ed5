"""Row counts observed during a write."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import Observation
from pyspark.sql import functions as F

from contrail.sources.tables import observed


def test_a_write_whose_empty_branch_was_pruned_counts_zero(spark, tmp_dir):
    some, none = Observation("some"), Observation("none")
    ids, rows = spark.range(10), F.count(F.lit(1)).alias("rows")
    ids.observe(some, rows).write.parquet(f"{tmp_dir}/some")
    nothing = ids.where("id > 100").repartition(3).observe(none, rows).where("id > 3").repartition(2)
    nothing.join(ids.hint("merge"), "id").write.parquet(f"{tmp_dir}/none")
    assert observed(some, ["rows"]) == {"rows": 10}
    assert observed(none, ["rows"]) == {"rows": 0}


def test_other_errors_are_raised():
    with pytest.raises(PySparkException):
        observed(Observation("never used"), ["rows"])
