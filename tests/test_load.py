"""CSV extract parsing, quarantine, gated loads and reconciled full refreshes."""

from __future__ import annotations

import csv

import pytest
from orderlens.sources.schema import RAW_COLUMN_NAMES


def _python_parse(rows):
    """Brute-force check: Python's csv module over each file."""
    files = {}
    for r in rows:
        files.setdefault(r.file_name, {})[r.line_no] = r
    accepted, rejected = {}, {}
    for fn, lines in files.items():
        head = lines[1]
        header = [h.strip() for h in next(csv.reader([bytes(head.content).decode(head.encoding)]))]
        for no, r in lines.items():
            if no == 1:
                continue
            text = bytes(r.content).decode(r.encoding)
            fields = next(csv.reader([text])) if text else [""]
            if len(fields) != len(header):
                rejected[(fn, no)] = ("field_count", len(fields))
            else:
                accepted[(fn, no)] = dict(zip(header, fields))
    return accepted, rejected


def _extract(spark, lines, encoding="UTF-8", name="f.csv"):
    data = [(name, i + 1, encoding, line.encode("utf-8" if encoding == "UTF-8" else "latin-1"))
            for i, line in enumerate(lines)]
    return spark.createDataFrame(data, "file_name string, line_no bigint, encoding string, content binary")


def test_csv_files_reader(spark, scratch_dir):
    """CSV files on disk: padded headers, quoted commas, Latin-1 text (made-up rows)."""
    import os

    from orderlens.sources.csv_files import read_order_line_csv

    names = list(RAW_COLUMN_NAMES)
    header = ",".join(f"  {n} " if i % 7 == 0 else n for i, n in enumerate(names))
    row = {n: "1" for n in names}
    row["product_name"] = '"Desk, ""Oak"""'
    row["customer_lname"] = "Muñoz"
    row["sales"] = "NaN"
    bad = dict(row)
    bad["order_id"] = "12x"
    lines = [header, ",".join(row[n] for n in names), ",".join(bad[n] for n in names)]
    path = os.path.join(scratch_dir, "extract.csv")
    with open(path, "w", encoding="latin-1") as fh:
        fh.write("\n".join(lines) + "\n")
    df = read_order_line_csv(spark, path, "ISO-8859-1").collect()
    assert len(df) == 2
    good = [r for r in df if not r.malformed][0]
    assert good.product_name == 'Desk, "Oak"' and good.customer_lname == "Muñoz"
    assert good.sales is None and good.order_id == 1
    assert [r for r in df if r.malformed][0].order_id is None


def test_tables_left_by_an_earlier_run_are_replaced(spark):
    """Files at a table's location that the catalog does not know (an earlier session's output)."""
    from orderlens.sources import warehouse_io

    table = "analytics.left_over_test"
    path = warehouse_io.table_location(spark, table)
    spark.range(5).write.mode("overwrite").parquet(path)
    spark.sql("CREATE DATABASE IF NOT EXISTS analytics")
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    warehouse_io.replace_table(spark.range(3), table)
    assert spark.table(table).count() == 3
    loaded = "raw_data.left_over_load"
    spark.range(4).write.mode("overwrite").parquet(warehouse_io.table_location(spark, loaded))
    spark.sql("CREATE DATABASE IF NOT EXISTS raw_data")
    spark.sql(f"DROP TABLE IF EXISTS {loaded}")
    assert warehouse_io.full_refresh_load(spark.range(7), loaded) == 7
    assert warehouse_io.read_back_count(spark, loaded) == 7
