"""Column names and types for every layer.

A ``SchemaDict`` maps column names to Spark SQL types, in column order.
"""

from collections.abc import Iterable

SchemaDict = dict[str, str]


def quoted(name: str) -> str:
    """Quote a column name so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def sql_string_literal(text: str) -> str:
    """Escape and quote text as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def to_ddl(schema: SchemaDict) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in schema.items()
    )


def _columns_of_type(names: Iterable[str], data_type: str) -> SchemaDict:
    return dict.fromkeys(names, data_type)


FACILITY = "formation_sanitaire"
AREA_COLUMNS = ("pays", "region", "province", "district_sanitaire", "commune")
LOCATION_COLUMNS = (*AREA_COLUMNS, FACILITY)
RAW_COMMUNE = "commune_arrondissement"
RAW_LOCATION_COLUMNS = tuple(
    RAW_COMMUNE if name == "commune" else name for name in LOCATION_COLUMNS
)

# The ten causes of maternal death on the reporting form: code and label, in display order.
CAUSE_LABELS = {
    "autres_complications": "Autres complications obstétricales",
    "complications_avortements": "Complications des avortements",
    "disproportion_foeto_pelvienne": "Disproportion foeto-pelvienne",
    "eclampsie": "Eclampsie",
    "geu": "GEU",
    "hemorragie": "Hémorragie",
    "infections": "Infections",
    "presentation_vicieuse": "Présentation vicieuse",
    "rupture_uterine": "Rupture utérine",
    "retention_placentaire": "Rétention placentaire",
}
# The cause dimension member for measures that are not broken down by cause.
ALL_CAUSES = "TOTAL"

CAUSE_COLUMNS = tuple(f"deces_{code}" for code in CAUSE_LABELS)
AGE_BAND_COLUMNS = ("nouveau_nes_decedes_0_6_jours", "nouveau_nes_decedes_7_28_jours")
COUNT_COLUMNS = (
    "deces_maternels_total",
    *CAUSE_COLUMNS,
    "deces_maternels_communaute",
    "deces_maternels_audites",
    "deces_neonatals_communaute",
    *AGE_BAND_COLUMNS,
)
DEATH_PROPORTIONS = (
    "proportion_deces_maternels_audites",
    "proportion_deces_maternels_pour_100k",
    "proportion_deces_neonatals_audites",
    "proportion_deces_neonatal_naissances_vivantes",
)
ANTENATAL_PROPORTION = "proportion_femmes_cpn1_trimestre1"
PROPORTIONS = (*DEATH_PROPORTIONS, ANTENATAL_PROPORTION)
MEASURES = (*COUNT_COLUMNS, *PROPORTIONS)

# The 28 raw columns of the reporting form, as entered.
SOURCE_SCHEMA: SchemaDict = {
    **_columns_of_type((*RAW_LOCATION_COLUMNS, "periode", *COUNT_COLUMNS), "string"),
    **_columns_of_type(PROPORTIONS, "double"),
}

# The workbook header for each source column.
MATERNAL_HEADER = "Décès maternels par cause de complication obstétricale"
STANDARD_HEADERS = {
    "pays": "Pays",
    "region": "Région",
    "province": "Province",
    "district_sanitaire": "District sanitaire",
    "commune_arrondissement": "Commune/arrondissement",
    "formation_sanitaire": "Formation sanitaire",
    "periode": "Période",
    "deces_maternels_total": MATERNAL_HEADER,
    **{
        f"deces_{code}": f"{MATERNAL_HEADER} {label}"
        for code, label in CAUSE_LABELS.items()
    },
    "deces_maternels_communaute": "Nombre de décès maternel en communauté",
    "deces_maternels_audites": "Nombre de décès maternels audités",
    "deces_neonatals_communaute": "Nombre de décès néonatal en communauté",
    "nouveau_nes_decedes_0_6_jours": "Nouveau-nes decedes de 0-6 jours",
    "nouveau_nes_decedes_7_28_jours": "Nouveau-nes decedes de 7-28 jours",
    "proportion_deces_maternels_audites": "Proportion de deces maternels audites",
    "proportion_deces_maternels_pour_100k": "Proportion de deces maternels pour 100 000",
    "proportion_deces_neonatals_audites": "Proportion de deces neonatals audites",
    "proportion_deces_neonatal_naissances_vivantes": (
        "Proportion de deces neonatal (naissances vivantes)"
    ),
    "proportion_femmes_cpn1_trimestre1": "Proportion de femmes vues au 1er trimestre pour la CPN1",
}

# Row lineage. file_id and row_no are only set for rows extracted from workbooks.
LINEAGE_SCHEMA: SchemaDict = {
    "report_id": "bigint",
    "file_id": "bigint",
    "row_no": "int",
    "source_file": "string",
    "ingestion_timestamp": "timestamp_ntz",
    "batch_id": "string",
}
# Sort key for report recency: the latest report sorts last.
ARRIVAL_ORDER = ("ingestion_timestamp", "file_id", "row_no", "report_id")

BRONZE_SCHEMA: SchemaDict = {
    **LINEAGE_SCHEMA,
    **SOURCE_SCHEMA,
    "data_quality_score": "decimal(3,2)",
}
DELIVERY_SCHEMA: SchemaDict = {
    "file_id": "bigint",
    "source_file": "string",
    "received_at": "timestamp_ntz",
    "workbook": "binary",
}
# The extraction result for each delivered file. File IDs are only unique within a feed.
RECEIPT_SCHEMA: SchemaDict = {
    "feed": "int",
    "file_id": "bigint",
    "source_file": "string",
    "received_at": "timestamp_ntz",
    "batch_id": "string",
    "extraction_status": "string",
    "error": "string",
    "num_rows": "bigint",
    "num_columns": "int",
    "missing_headers": "array<string>",
}
QUARANTINE_SCHEMA: SchemaDict = {**LINEAGE_SCHEMA, **SOURCE_SCHEMA, "reason": "string"}

CLEANED_SCHEMA: SchemaDict = {
    **_columns_of_type((*LOCATION_COLUMNS, "periode"), "string"),
    **_columns_of_type(MEASURES, "double"),
    "periode_date": "date",
    **_columns_of_type(("annee", "mois", "trimestre", "semestre"), "int"),
    "geo_id": "string",
    "total_deces_maternels_calcule": "double",
    "total_deces_neonatals": "double",
}

# Maps each silver rate column to the reported proportion it is derived from.
RATE_SOURCES = {
    "taux_mortalite_maternelle": "proportion_deces_maternels_pour_100k",
    "taux_audit_deces_maternels": "proportion_deces_maternels_audites",
    "taux_mortalite_neonatale": "proportion_deces_neonatal_naissances_vivantes",
    "couverture_cpn1_trimestre1": ANTENATAL_PROPORTION,
}
SILVER_REPORT_SCHEMA: SchemaDict = {
    **_columns_of_type((*LOCATION_COLUMNS, "geo_id"), "string"),
    "periode_date": "date",
    **_columns_of_type(("annee", "trimestre", "mois", "semestre"), "int"),
    **_columns_of_type((*COUNT_COLUMNS, "total_deces_neonatals"), "int"),
    "taux_mortalite_maternelle": "decimal(10,2)",
    "taux_audit_deces_maternels": "decimal(5,2)",
    "taux_mortalite_neonatale": "decimal(10,2)",
    "couverture_cpn1_trimestre1": "decimal(5,2)",
}
COMPLETENESS_SCHEMA: SchemaDict = _columns_of_type(
    ("completude_donnees", "taux_remplissage"), "decimal(5,2)"
)
PROCESSING_SCHEMA: SchemaDict = {
    "processed_timestamp": "timestamp_ntz",
    "processing_version": "string",
}
SILVER_SCHEMA: SchemaDict = {
    **LINEAGE_SCHEMA,
    **SILVER_REPORT_SCHEMA,
    **COMPLETENESS_SCHEMA,
    **PROCESSING_SCHEMA,
}

# Maps each neonatal fact measure to its silver source column.
NEONATAL_SOURCES = {
    "deces_0_6_jours": AGE_BAND_COLUMNS[0],
    "deces_7_28_jours": AGE_BAND_COLUMNS[1],
    "deces_communaute": "deces_neonatals_communaute",
    "taux_mortalite_neonatale": "taux_mortalite_neonatale",
}
# State kept between loads: the arrival order of the latest report per facility and month.
_LATEST_REPORT_COLUMNS = (
    FACILITY,
    "periode_date",
    "annee",
    "mois",
    *ARRIVAL_ORDER,
    "batch_id",
)
LATEST_REPORT_SCHEMA: SchemaDict = {
    name: SILVER_SCHEMA[name] for name in _LATEST_REPORT_COLUMNS
}


def _fact_schema(**columns: str) -> SchemaDict:
    keys = _columns_of_type(("fait_id", "geo_key", "date_key"), "bigint")
    return {**keys, **columns, "created_at": "timestamp_ntz", "batch_id": "string"}


DIMENSION_TABLES = ("geo_dimension", "time_dimension", "death_causes")
# The grain of each fact table: the keys that uniquely identify a row.
FACT_GRAINS = {
    "neonatal_facts": ("geo_key", "date_key"),
    "maternal_facts": ("geo_key", "date_key", "cause_key"),
    "indicator_facts": ("geo_key", "date_key"),
}
STAR_TABLES = (*DIMENSION_TABLES, *FACT_GRAINS)
# Maps each fact foreign key to the dimension it references.
KEY_DIMENSIONS = {
    "geo_key": "geo_dimension",
    "date_key": "time_dimension",
    "cause_key": "death_causes",
}

# Schemas of the tables that jobs read by name.
TABLE_SCHEMAS: dict[str, SchemaDict] = {
    "raw_reports": {
        "report_id": "bigint",
        **SOURCE_SCHEMA,
        "source_file": "string",
        "ingestion_timestamp": "timestamp_ntz",
    },
    "report_births": {"report_id": "bigint", "naissances_vivantes": "int"},
    "report_workbooks": DELIVERY_SCHEMA,
    "next_day_workbooks": DELIVERY_SCHEMA,
    "legacy_workbooks": DELIVERY_SCHEMA,
    "geo_dimension": {
        "geo_key": "bigint",
        **_columns_of_type((*LOCATION_COLUMNS, "code_formation"), "string"),
        "latitude": "decimal(10,8)",
        "longitude": "decimal(11,8)",
        "effective_date": "date",
        "expiration_date": "date",
        "is_current": "boolean",
        "version_no": "int",
    },
    "time_dimension": {
        "date_key": "bigint",
        "date_jour": "date",
        **_columns_of_type(
            ("annee", "trimestre", "mois", "semaine", "jour", "semestre"), "int"
        ),
        "nom_mois": "string",
        "est_debut_mois": "boolean",
        "est_fin_mois": "boolean",
    },
    "death_causes": {
        "cause_key": "bigint",
        **_columns_of_type(("code_cause", "nom_cause", "categorie"), "string"),
        "niveau_gravite": "int",
        "ordre_affichage": "int",
        "est_actif": "boolean",
    },
    "neonatal_facts": _fact_schema(
        deces_0_6_jours="int",
        deces_7_28_jours="int",
        deces_communaute="int",
        taux_mortalite_neonatale="decimal(10,2)",
    ),
    "maternal_facts": _fact_schema(
        cause_key="bigint",
        nombre_deces="int",
        deces_communaute="int",
        deces_audites="int",
        taux_mortalite="decimal(10,2)",
        proportion_audites="decimal(5,2)",
    ),
    "indicator_facts": _fact_schema(
        taux_audit_deces_maternels="decimal(5,2)",
        couverture_cpn1_trimestre1="decimal(5,2)",
        proportion_deces_pour_100k="decimal(10,2)",
        **COMPLETENESS_SCHEMA,
        nombre_formations_reportant="int",
    ),
    "load_runs": {
        "run_id": "string",
        "job_name": "string",
        **_columns_of_type(("run_date", "start_time", "end_time"), "timestamp_ntz"),
        "run_status": "string",
        "records_processed": "int",
        "records_inserted": "int",
        "records_updated": "int",
        "records_failed": "int",
        "error_message": "string",
    },
    "quality_checks": {
        **_columns_of_type(("check_id", "run_id", "check_name"), "string"),
        "check_timestamp": "timestamp_ntz",
        "checked_table": "string",
        "check_passed": "boolean",
        "expectation_suite": "string",
        "validation_result": "string",
    },
    "expectation_rules": {
        "rule_id": "bigint",
        **_columns_of_type(
            ("suite_name", "expectation_type", "checked_column"), "string"
        ),
        "value_set": "array<string>",
        "min_value": "double",
        "max_value": "double",
    },
    "public_holidays": {"holiday_date": "date", "holiday_name": "string"},
}
