"""Export files on disk read back through the same parsers, and messages published to a folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from salesloom.sinks import files
from salesloom.sources.sales import (parse_csv_lines, parse_json_records, read_csv_export_files,
                                     read_json_array_files)
from salesloom.streaming import jobs, sinks
from salesloom.streaming.orders import encode_order_messages, orders_from_topic

SALE = ["sku", "name", "customerName", "customerAge", "shippingCost", "saleDate", "quantitySold", "totalPrice"]


def test_csv_files_parse_like_the_line_table(spark, odd):
    # A physical line of a file cannot hold a line break, so such rows of the table are left out.
    lines = spark.read.parquet(f"{odd}/csv_sales_lines.parquet").where(~F.col("line").rlike("[\r\n]"))
    folder = tempfile.mkdtemp(prefix="csv-files-") + "/out"
    lines.orderBy("file_name", "line_no").select("line").coalesce(1).write.text(folder)
    from_files = parse_csv_lines(read_csv_export_files(spark, folder))
    from_table = parse_csv_lines(lines)
    assert from_files.select(*SALE).exceptAll(from_table.select(*SALE)).count() == 0
    assert from_table.select(*SALE).exceptAll(from_files.select(*SALE)).count() == 0


def test_json_array_files(spark, sf001):
    records = spark.read.parquet(f"{sf001}/json_sales_records.parquet")
    parsed = parse_json_records(records).where(~F.col("malformed"))
    folder = tempfile.mkdtemp(prefix="json-array-")
    rows = [r["record"] for r in records.orderBy("record_no").collect()]
    valid = [r for r in rows if r.rstrip().endswith("}")]
    with open(f"{folder}/sales.json", "w", encoding="utf-8") as fh:
        fh.write("[\n" + ",\n".join(valid) + "\n]\n")
    got = read_json_array_files(spark, folder)
    assert got.select(*SALE).exceptAll(parsed.select(*SALE)).count() == 0
    assert got.count() == len(valid)


def test_published_messages_stream_back(spark, sf0001):
    staging = spark.read.parquet(f"{sf0001}/staging_sales.parquet")
    countries = spark.read.parquet(f"{sf0001}/countries.parquet")
    root = tempfile.mkdtemp(prefix="publish-")
    messages = encode_order_messages(staging, countries)
    jobs.publish_messages(messages, "parquet", f"{root}/topic", {"topic": "orders"})
    jobs.publish_messages(messages.limit(3), "parquet", f"{root}/topic", {"topic": "orders"})
    index = sinks.IndexWriter(f"{root}/index")
    stream = jobs.read_order_topic(spark, "parquet", f"{root}/topic")
    jobs.run_to_end(jobs.index_orders(stream, index, f"{root}/ckpt"))
    docs = index.read(spark)
    assert docs.count() == staging.count() + 3
    assert docs.select("offset").distinct().count() == docs.count()
    direct = orders_from_topic(spark.read.parquet(f"{root}/topic"))
    assert docs.exceptAll(direct).count() == 0


def test_exports_are_split_into_small_files(spark, sf0001, tmp_path, monkeypatch):
    monkeypatch.setattr(files, "ROWS_PER_FILE", 50)
    staging = spark.read.parquet(f"{sf0001}/staging_sales.parquet").coalesce(1)
    for kind, write, read in (("csv", files.write_sales_csv, files.read_sales_csv),
                              ("json", files.write_sales_json, files.read_sales_json)):
        write(staging, f"{tmp_path}/{kind}")
        back = read(spark, f"{tmp_path}/{kind}")
        sizes = [r["count"] for r in back.groupBy(F.input_file_name()).count().collect()]
        assert max(sizes) <= 50 and sum(sizes) == staging.count()
    assert all(p.name.endswith(".json.gz") for p in (tmp_path / "json").glob("part-*"))
