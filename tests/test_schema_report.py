"""Tests for schema drift between stored tables and their declared schemas."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support.compare import collect_sorted_rows
from vitalstar.plans import layers, quality


def test_schema_report_lists_drifted_columns_with_null_counts(spark, data_dir):
    input_dir = data_dir()
    drifted_data = {
        "cause_key": ["1", "2"],
        "code_cause": ["geu", None],
        "note": [None, 1.5],
    }
    pq.write_table(pa.table(drifted_data), f"{input_dir}/death_causes.parquet")
    report_df = quality.warehouse_schema_report(spark, input_dir)
    rows = collect_sorted_rows(
        report_df, "table_name", "column_name", "finding", "missing_count"
    )
    findings = {
        column: tuple(rest) for table, column, *rest in rows if table == "death_causes"
    }
    assert findings["cause_key"] == ("mistyped", 0)
    assert findings["code_cause"] == ("as_declared", 1)
    assert findings["note"] == ("extra", 1)
    assert findings["nom_cause"] == ("missing", None)
    assert {row[2:] for row in rows if row[0] != "death_causes"} == {("as_declared", 0)}


def test_bronze_load_rejects_reports_with_missing_column(spark, data_dir):
    path = f"{data_dir()}/raw_reports.parquet"
    pq.write_table(pq.read_table(path).drop_columns("periode"), path)
    with pytest.raises(ValueError, match="periode"):
        layers.bronze_load(spark, path.rpartition("/")[0])
