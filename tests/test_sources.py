import datetime as dt

from pyspark.sql import functions as F

from insightkit.plans import sales_jobs
from insightkit.sources import files
from insightkit.sources.brief_export import parse_exports, snapshot_from_export
from tests.conftest import data_dir


def test_value_map_rerun_replaces_only_its_date(spark, scratch_dir):
    spark.conf.set("spark.insightkit.outputDir", scratch_dir)
    d = data_dir("sf0.001")
    first = {r.table_name: r.n_rows for r in sales_jobs.run_value_map_report(spark, d, "2024-11-18").collect()}
    sales_jobs.run_value_map_report(spark, d, "2024-11-25")
    again = {r.table_name: r.n_rows for r in sales_jobs.run_value_map_report(spark, d, "2024-11-18").collect()}
    assert first == again and len(first) == 7
    from insightkit.sources.sinks import job_output_path
    root = job_output_path(spark, d, "value_map")
    shares = spark.read.parquet(f"{root}/brand_share_by_size")
    per_date = {r.run_date: r["count"] for r in shares.groupBy("run_date").count().collect()}
    assert per_date == {dt.date(2024, 11, 18): first["brand_share_by_size"],
                        dt.date(2024, 11, 25): first["brand_share_by_size"]}


def test_lines_of_a_split_file_are_numbered_by_many_tasks(spark, scratch_dir):
    for name, n in (("large", 5000), ("small", 3)):
        with open(f"{scratch_dir}/{name}.csv", "w") as file:
            file.writelines(f"{i},{name}\n" for i in range(n))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        numbered = files.with_file_ordinal(spark.read.schema("i long, name string").csv(scratch_dir))
        assert spark.read.schema("i long, name string").csv(scratch_dir).rdd.getNumPartitions() > 5
        assert numbered.filter("ord <> i").count() == 0 and numbered.count() == 5003
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_promote_header_and_drop_blank(spark, scratch_dir):
    # A made-up sheet export: two preamble lines, a header line, then data with an empty column.
    with open(f"{scratch_dir}/sheet.csv", "w") as fh:
        fh.write("Report,,\nGeography,,\nBrand,Units,Note\nA,3,\nB,4,\n,,\n")
    raw = spark.read.option("header", False).csv(f"{scratch_dir}/sheet.csv")
    table = files.promote_header(files.with_file_ordinal(raw), 2)
    cleaned = files.drop_blank(table.drop("ord"))
    assert cleaned.columns == ["Brand", "Units"]
    assert sorted(map(tuple, cleaned.collect())) == [("A", "3"), ("B", "4")]


def test_value_map_wide_layout(spark, scratch_dir):
    spark.conf.set("spark.insightkit.outputDir", scratch_dir)
    manifest = {r.table_name: r.n_rows for r in
                sales_jobs.run_value_map_report(spark, data_dir("sf0.001"), "2024-11-18", wide=True).collect()}
    assert len(manifest) == 14
    assert manifest["brand_share_by_size_wide"] * 5 == manifest["brand_share_by_size"]
    assert manifest["volume_table_wide"] * 5 == manifest["volume_table"] * 2


def test_brief_exports_keep_entity_lines(spark):
    # Made-up exports: one with preamble, market total, gaps and a source line; one that breaks off early.
    label = "Brand," + ",".join(["Jul 09 2023 - Jul 15 2023"] * 3 + ["Jul 16 2023 - Jul 22 2023"] + ["x"] * 20)
    total = 'Grand Total,1,"$2,000",n/a,"$4,500",5,6,' + ",".join(str(i) for i in range(7, 25))
    lines = ["Weekly, by brand", None, ",Dollars,,,", label, total, "Acme" + "," * 23 + ",9.5", '"Source: panel, weekly"']
    rows = [(i, "a.csv", line) for i, line in enumerate(lines)] + [(90, "b.csv", "Weekly, by brand")]
    exports = parse_exports(spark.createDataFrame(rows, "line_id bigint, file_name string, line string"))
    got = {r.entity: r for r in snapshot_from_export(exports).collect()}
    assert got.keys() == {"Industry", "Acme"}
    industry = got["Industry"]
    assert (industry.dollars_ly, industry.dollars_lw, industry.dollars_cur, industry.dollars_ytd) == (2000, None, 4500, 6)
    assert (industry.units_ly, industry.units_ytd, industry.unit_share_ytd) == (8, 12, 24)
    assert str(industry.week_end) == "2023-07-22"
    assert got["Acme"].unit_share_ytd == 9.5 and got["Acme"].dollars_cur is None
