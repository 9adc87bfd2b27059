"""Row factories with sensible defaults and helpers for writing test tables. Names are fictional."""

import re
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from vitalstar.schema import (
    ALL_CAUSES,
    CAUSE_LABELS,
    COUNT_COLUMNS,
    PROPORTIONS,
    TABLE_SCHEMAS,
    SchemaDict,
)
from vitalstar.sources.tables import literal_rows

Record = dict[str, Any]

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def _to_arrow_type(dtype: str) -> pa.DataType:
    precision_and_scale = [int(number) for number in re.findall(r"\d+", dtype)]
    return (
        pa.decimal128(*precision_and_scale)
        if precision_and_scale
        else _ARROW_TYPES[dtype]
    )


def create_df(
    spark: SparkSession, schema: str | SchemaDict, *rows: Sequence[Any]
) -> DataFrame:
    """Create a DataFrame from tuples and a schema such as ``"key int, name string"``."""
    if isinstance(schema, str):
        schema = dict(column.split() for column in schema.split(", "))
    return literal_rows(spark, [dict(zip(schema, row)) for row in rows], schema)


def write_table(path: Path, name: str, rows: Iterable[Mapping[str, Any]]) -> None:
    """Write rows of a named table to one Parquet file."""
    schema = pa.schema(
        {column: _to_arrow_type(dtype) for column, dtype in TABLE_SCHEMAS[name].items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_tables(folder: Path, **tables: Iterable[Mapping[str, Any]]) -> str:
    """Write every input table to ``folder``. Tables that are not provided are written empty."""
    for name in TABLE_SCHEMAS:
        write_table(folder / f"{name}.parquet", name, tables.pop(name, ()))
    assert not tables, f"unknown tables {list(tables)}"
    return str(folder)


def read_input_rows(folder: str, name: str) -> list[Record]:
    """Read the rows of an input table without Spark."""
    return pq.read_table(Path(folder, f"{name}.parquet")).to_pylist()


def report(
    report_id: int, facility: str | None = "Centre Alpha", **changes: Any
) -> Record:
    """Build a valid raw report for March 2024 with no deaths. Higher IDs are ingested later."""
    return {
        "report_id": report_id,
        "pays": "Kéméranie",
        "region": "Nord",
        "province": "Lac",
        "district_sanitaire": "District Un",
        "commune_arrondissement": "Bourg",
        "formation_sanitaire": facility,
        "periode": "Mars 2024",
        **dict.fromkeys(COUNT_COLUMNS, "0"),
        **dict.fromkeys(PROPORTIONS, 0.0),
        "source_file": "march.xlsx",
        "ingestion_timestamp": datetime(2024, 4, 5) + timedelta(minutes=report_id),
        **changes,
    }


def geography(geo_key: int, facility: str = "Centre Alpha", **changes: Any) -> Record:
    """Build a current geography dimension row with the same location as :func:`report`."""
    return {
        "geo_key": geo_key,
        "pays": "Kéméranie",
        "region": "Nord",
        "province": "Lac",
        "district_sanitaire": "District Un",
        "commune": "Bourg",
        "formation_sanitaire": facility,
        "effective_date": date(2022, 1, 1),
        "expiration_date": date(9999, 12, 31),
        "is_current": True,
        "version_no": 1,
        **changes,
    }


def month(year: int, month_no: int, **changes: Any) -> Record:
    """Build a time dimension row for the first day of a month."""
    month_start = date(year, month_no, 1)
    return {
        "date_key": int(f"{month_start:%Y%m%d}"),
        "date_jour": month_start,
        "annee": year,
        "trimestre": (month_no + 2) // 3,
        "mois": month_no,
        "semaine": month_start.isocalendar().week,
        "jour": 1,
        "semestre": (month_no + 5) // 6,
        "nom_mois": f"Mois {month_no}",
        "est_debut_mois": True,
        "est_fin_mois": False,
        **changes,
    }


def causes() -> list[Record]:
    """Build the cause dimension, keyed from 1 in report form order. Key 11 is the all-cause total."""
    return [
        {
            "cause_key": key,
            "code_cause": code,
            "nom_cause": code.title(),
            "est_actif": key != 3,
        }
        for key, code in enumerate([*CAUSE_LABELS, ALL_CAUSES], start=1)
    ]


def make_fact(
    fait_id: int, geo_key: int, date_key: int = 20240301, **changes: Any
) -> Record:
    """Build a previously loaded fact row with no deaths, valid for any of the three fact tables."""
    count_columns = (
        "deces_0_6_jours",
        "deces_7_28_jours",
        "deces_communaute",
        "nombre_deces",
    )
    return {
        "fait_id": fait_id,
        "geo_key": geo_key,
        "date_key": date_key,
        "cause_key": 1,
        **dict.fromkeys((*count_columns, "deces_audites"), 0),
        "taux_mortalite_neonatale": Decimal("0.00"),
        "created_at": datetime(2024, 4, 1),
        "batch_id": "earlier",
        **changes,
    }


def make_job_run(run_id: str, **changes: Any) -> Record:
    """Build a successful ten-minute job run."""
    start = changes.get("start_time", datetime(2026, 1, 10, 2))
    return {
        "run_id": run_id,
        "job_name": "load",
        "run_date": start,
        "start_time": start,
        "end_time": start + timedelta(minutes=10),
        "run_status": "success",
        **changes,
    }


def make_check(check_id: str, run_id: str | None, **changes: Any) -> Record:
    """Build a failed quality check, five minutes into the default :func:`make_job_run` run."""
    return {
        "check_id": check_id,
        "run_id": run_id,
        "check_name": "nulls",
        "check_timestamp": datetime(2026, 1, 10, 2, 5),
        "check_passed": False,
        **changes,
    }


def delivery(file_id: int, workbook: bytes | None, **changes: Any) -> Record:
    """Build a workbook delivery row. Higher IDs are received later."""
    return {
        "file_id": file_id,
        "source_file": f"inbox/{file_id}.xlsx",
        "received_at": datetime(2024, 4, 5) + timedelta(hours=file_id),
        "workbook": workbook,
        **changes,
    }
