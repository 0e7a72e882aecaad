"""What jobs write can be read back: CSV point files, reports, and streams over tables of part files."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from skyward.jobs import streams
from skyward.jobs.files import dominance_job_2d, dominance_job_3d, report_csv, write_point_files
from skyward.operators.approx import approx_quantiles
from skyward.plans.windows import running_sum
from skyward.sources.csv_points import read_points
from skyward.sources.report import format_report, write_report
from skyward.sources.tables import points


def _csv(spark, path, lines):
    spark.createDataFrame([(x,) for x in lines], "line string").coalesce(1).write.text(path)


def test_reordered_header_with_a_schema(spark, scratch):
    _csv(spark, scratch, ["y,index,x", "5,1,7"])
    assert read_points(spark, scratch, _schema()).collect()[0].asDict() == {"index": 1, "x": 7, "y": 5}


def _schema():
    from pyspark.sql.types import LongType, StructField, StructType

    return StructType([StructField(c, LongType()) for c in ("index", "x", "y")])


def test_files_with_different_headers_are_refused(spark, scratch):
    _csv(spark, f"{scratch}/a", ["index,x,y", "1,2,3"])
    _csv(spark, f"{scratch}/b", ["y,x,index", "3,2,1"])
    with pytest.raises(Exception, match="(?i)header"):
        read_points(spark, f"{scratch}/*").collect()


def test_report_of_a_csv_path(spark, scratch):
    _csv(spark, f"{scratch}/in", ["x,index,y", "1,1,1", "2,2,2", "2,3,2", ",4,9"])
    report_csv(spark, f"{scratch}/in", 2, f"{scratch}/out")
    lines = sorted(r.value for r in spark.read.text(f"{scratch}/out").collect())
    assert lines == ["1(1, 1): 2 greater elements.", "2(2, 2): 0 greater elements.", "3(2, 2): 0 greater elements.", "Number of elements: 3"]
    _csv(spark, f"{scratch}/none", ["index,x,y"])
    assert [r.line for r in report_csv(spark, f"{scratch}/none", 2).collect()] == ["Number of elements: 0"]


def _as_folder(spark, data_dir, scratch, name):
    spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")


def test_written_point_files_read_back(spark, data_dir, scratch):
    for name in ("points_2d", "points_3d"):
        _as_folder(spark, data_dir, scratch, name)
    write_point_files(spark, scratch, f"{scratch}/files")
    rows = points(spark, scratch, 2).select("set_id", "index", "x", "y").na.drop()
    for (set_id,) in rows.select("set_id").distinct().orderBy("set_id").limit(2).collect():
        back = read_points(spark, f"{scratch}/files/dims=2/set_id={set_id}")
        assert Counter(back.collect()) == Counter(rows.filter(F.col("set_id") == set_id).drop("set_id").collect())


def test_set_without_complete_rows_has_a_file_with_its_header(spark, scratch):
    for dims, z in ((2, ""), (3, ", z long")):
        rows = [(1, 1, 2, 3, 4)[: dims + 2], (2, None, 2, 3, 4)[: dims + 2]]
        spark.createDataFrame(rows, f"set_id long, index long, x long, y long{z}").write.parquet(f"{scratch}/points_{dims}d.parquet")
    found = write_point_files(spark, scratch, f"{scratch}/files").where("dims = 2").orderBy("set_id", F.desc("is_header")).collect()
    assert [(r.set_id, r.line) for r in found] == [(1, "index,x,y"), (1, "1,2,3"), (2, "index,x,y")]
    assert [r.value for r in spark.read.text(f"{scratch}/files/dims=2/set_id=2").collect()] == ["index,x,y"]
    assert read_points(spark, f"{scratch}/files/dims=2/*").count() == 1


def test_only_the_first_upload_of_a_path_is_counted(spark, scratch):
    uploads = [(1, "a", 3, "2026-01-01"), (2, "a", 2, "2026-01-02"), (3, "b", 2, "2026-01-03"), (4, "b", 3, "2026-01-04")]
    spark.createDataFrame(uploads, "file_id long, path string, dims int, at string").selectExpr(
        "file_id", "path", "dims", "cast(at as timestamp_ntz) uploaded_at"
    ).write.parquet(f"{scratch}/uploads.parquet")
    lines = [(i, k + 1, x) for i, _, d, _ in uploads for k, x in enumerate(["index,x,y,z", "1,2,3,4"] if d == 3 else ["index,x,y", "1,2,3"])]
    spark.createDataFrame(lines, "file_id long, line_no long, line string").write.parquet(f"{scratch}/point_files.parquet")
    assert [r.file_id for r in dominance_job_2d(spark, scratch).collect()] == [3]
    assert [r.file_id for r in dominance_job_3d(spark, scratch).collect()] == [1]


def test_streams_read_tables_of_part_files(spark, data_dir, scratch):
    _as_folder(spark, data_dir, scratch, "points_2d")
    expected = streams.streaming_dominance_2d(spark, f"{data_dir}/sf0.001")
    found = streams.streaming_dominance_2d(spark, scratch)
    assert found.count() == expected.count() > 0


def test_quantiles_of_neighbouring_large_integers(spark):
    values = [2**53 + k for k in range(1, 100, 2)]
    got = approx_quantiles(spark.createDataFrame([(1, v) for v in values], "g int, v long"), ["g"], "v", [0.1, 0.5, 0.9]).orderBy("p").collect()
    assert [r.value for r in got] == [values[4], values[24], values[44]]


def test_running_sum_with_over_512_pieces(spark):
    rows = running_sum(spark.range(1200).withColumn("w", F.lit(2)), ["id"], "w", rows_per_task=2, unique_keys=True).collect()
    assert all(r.running == 2 * r.id for r in rows) and len(rows) == 1200


def test_a_report_has_few_files_a_group(spark, scratch):
    counts = spark.range(2000).selectExpr("id % 50 set_id", "id index", "id x", "id y", "id greater_count").repartition(8)
    report = format_report(counts, ["set_id"], "index", ["x", "y"], rows=counts)
    write_report(report, scratch, ["set_id"])
    written = spark.read.text(scratch)
    assert written.count() == 2050
    assert written.select(F.input_file_name()).distinct().count() <= 50 + 50 + 8
