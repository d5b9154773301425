"""Declared schemas of the input tables and a reader that applies them at scan time.

Declaring the schema avoids a schema-inference pass over the files and makes type drift fail loudly.
Parquet column pruning and filter pushdown still apply to every read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
I = T.IntegerType()
D = T.DoubleType()
B = T.BooleanType()
NTZ = T.TimestampNTZType()
DATE = T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "retail_sales": _schema(
        ("line_no", L), ("period", S), ("size_band", S), ("quantum_dot", S), ("series", S), ("brand", S),
        ("outlet", S), ("price_band", S), ("platform", S), ("dollars", S), ("units", S),
    ),
    "tracked_models": _schema(
        ("model", S), ("channel", S), ("brand", S), ("category", S), ("model_year", I), ("series", S),
        ("size_inch", I), ("list_ord", L),
    ),
    "brand_targets": _schema(("brand", S), ("display_size", S), ("target_index", I)),
    "listing_pages": _schema(
        ("page_id", L), ("channel", S), ("brand", S), ("page_no", I), ("crawled_at", NTZ), ("url", S), ("html", S),
    ),
    "product_returns": _schema(
        ("record_id", L), ("week_end", DATE), ("channel", S), ("brand", S), ("model", S),
        ("install_support", S), ("returns", L), ("unit_sales", L),
    ),
    "forum_posts": _schema(
        ("post_id", S), ("kind", S), ("source_file", S), ("author", S), ("author_fullname", S), ("subreddit", S),
        ("subreddit_id", S), ("parent_id", S), ("body", S), ("score", L), ("utc_datetime_str", S),
        ("has_ts", B), ("retrieved_on", NTZ),
    ),
    "place_gazetteer": _schema(
        ("subreddit", S), ("place_name", S), ("state_name", S), ("is_city", S), ("is_district", S),
        ("is_state", S), ("row_ord", L),
    ),
    "news_sites": _schema(("domain", S), ("site_name", S), ("country", S), ("scope", S), ("lean", S)),
    "property_sales": _schema(
        ("transaction_id", S), ("price", L), ("transfer_date", NTZ), ("postcode", S), ("property_type", S),
        ("old_new", S), ("duration", S), ("paon", S), ("saon", S), ("street", S), ("locality", S),
        ("town_city", S), ("district", S), ("county", S), ("ppd_category", S), ("record_status", S),
    ),
    "brief_exports": _schema(("line_id", L), ("file_name", S), ("line", S)),
    "experiment_runs": _schema(
        ("segment", S), ("dataset_size", S), ("model", S), ("rmse", D), ("seconds", D), ("cluster", S),
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def path_is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streams a table's files with its declared schema: every file of a ``<name>.parquet`` folder as it
    arrives, or the single ``<name>.parquet`` file of ``data_dir``."""
    reader = spark.readStream.schema(SCHEMAS[name]).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(data_dir, name)
    if path_is_dir(spark, path):
        return reader.load(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").load(data_dir.rstrip("/"))
