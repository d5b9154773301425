"""Plan checks: every job stays on JVM expressions (no Python UDF in any physical plan)."""

import inspect
import io
from contextlib import redirect_stdout

import pytest
from pyspark.sql import functions as F

from insightkit.functions.dates import run_stamp
from insightkit.plans import community_jobs, monitor_jobs, sales_jobs
from tests.conftest import data_dir

# Jobs that train models are left out: MLlib stages are JVM code, and fitting them here is slow.
SKIP = {"run_lasso_price_model", "run_forest_price_model", "run_boosted_price_model", "run_price_model_experiments"}
JOBS = [(m.__name__.split(".")[-1], n, f) for m in (sales_jobs, community_jobs, monitor_jobs)
        for n, f in inspect.getmembers(m, inspect.isfunction) if n.startswith("run_") and n not in SKIP]


@pytest.mark.parametrize("module,name,job", JOBS, ids=[f"{m}.{n}" for m, n, _ in JOBS])
def test_no_python_udf_in_plan(spark, module, name, job):
    df = job(spark, data_dir("sf0.001"))
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    plan = buf.getvalue()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_run_stamp(spark):
    df = spark.createDataFrame([("2024-12-24",)], "d string")
    week, text = run_stamp("d")
    row = df.select(week.alias("w"), text.alias("t")).first()
    assert (row.w, row.t) == (52, "2024-12-24")
