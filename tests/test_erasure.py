"""Erased persons leave no row in any file, also when a run breaks off."""

import os

import pyarrow.parquet as pq
import pytest

from orderlake.plans import erasure

# Made up for the test: persons a and b ask for erasure; order o3 has no owner left to find.
CUSTOMERS = [("c1", "a"), ("c1", "a"), ("c2", "b"), ("c3", "keep"), ("", "a"), ("c4", None), ("c5", "")]
ORDERS = [("o1", "c1"), ("o2", "c2"), ("o2", "c3"), ("o3", ""), ("o4", "c3"), ("", "c1")]
LINES = [("o1", 1), ("o1", 1), ("o2", 2), ("o3", 3), ("o4", 4), ("", 5), (None, 6)]
KEPT = {"customers": [CUSTOMERS[3], CUSTOMERS[5], CUSTOMERS[6]], "orders": [ORDERS[2], ORDERS[3], ORDERS[4]],
        "order_items": LINES[3:], "order_payments": LINES[3:]}


@pytest.fixture
def folders(spark, tmp_path):
    return erasure.store_tables({
        "customers": spark.createDataFrame(CUSTOMERS, "customer_id string, customer_unique_id string"),
        "orders": spark.createDataFrame(ORDERS, "order_id string, customer_id string"),
        "order_items": spark.createDataFrame(LINES, "order_id string, n int"),
        "order_payments": spark.createDataFrame(LINES, "order_id string, n int")}, str(tmp_path / "silver"))


@pytest.fixture
def persons(spark):
    return spark.createDataFrame([("a",), ("b",), ("a",), ("unknown",), ("",), (None,)], "customer_unique_id string")


def rows_in_files(folder):
    """Every row in any file below the folder, whether or not Spark would read the file."""
    return sorted((tuple(r.values()) for base, _, names in os.walk(folder) for name in names if name.endswith(".parquet")
                   for r in pq.ParquetFile(os.path.join(base, name)).read().to_pylist()), key=str)


def test_report_and_files(spark, folders, persons):
    report = {r.table: tuple(r)[1:] for r in erasure.erase_persons(spark, folders, persons).collect()}
    assert report == {"customers": (7, 4, 3), "orders": (6, 3, 3), "order_items": (7, 3, 4), "order_payments": (7, 3, 4)}
    for name, kept in KEPT.items():
        assert rows_in_files(folders[name]) == sorted(kept, key=str)
    assert not [r for r in erasure.erase_persons(spark, folders, persons).collect() if r.rows_erased]


@pytest.mark.parametrize("broken_table, half_replaced", [
    ("order_items", False), ("order_payments", True), ("orders", True), ("customers", True)])
def test_a_repeated_run_ends_in_the_same_tables(spark, folders, persons, monkeypatch, broken_table, half_replaced):
    def lost(table):
        if not table.folder.endswith(broken_table):
            return replace(table)
        if half_replaced:
            # The table's old files are gone and the new ones are not there yet.
            for name in os.listdir(table.folder):
                os.remove(os.path.join(table.folder, name))
        raise RuntimeError("executor lost")

    replace = erasure.StoredTable._replace
    with monkeypatch.context() as patch:
        patch.setattr(erasure.StoredTable, "_replace", lost)
        with pytest.raises(RuntimeError, match="lost"):
            erasure.erase_persons(spark, folders, persons)
    erasure.erase_persons(spark, folders, persons)
    assert {name: rows_in_files(folders[name]) for name in KEPT} == {n: sorted(k, key=str) for n, k in KEPT.items()}


def test_tables_of_a_stream_are_refused(spark, folders, persons):
    os.makedirs(os.path.join(folders["orders"], "_spark_metadata"))
    with open(os.path.join(folders["orders"], "_spark_metadata", "0"), "w") as log:
        log.write("v1")
    with pytest.raises(ValueError, match="belongs to a stream"):
        erasure.erase_persons(spark, folders, persons)
