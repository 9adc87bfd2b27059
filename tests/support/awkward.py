"""Small tables covering edge cases. All data is synthetic, including the malformed text."""

import math
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import product
from random import Random

from tests.support.tables import (
    Record,
    causes,
    make_check,
    make_fact,
    geography,
    make_job_run,
    month,
    report,
)
from vitalstar.schema import (
    AGE_BAND_COLUMNS,
    COUNT_COLUMNS,
    PROPORTIONS,
    RAW_LOCATION_COLUMNS,
)

EDGE_CASE_COUNTERS = [
    *(
        None,
        "",
        " ",
        "n/d",
        "1,5",
        "1 000",
        "1d",
        "nan",
        "inf",
        "1e999",
        "\xa03",
        "٣",
        "0x1",
    ),
    *(
        " 2 ",
        "2.0",
        ".4",
        "3.",
        "+1",
        "1e1",
        "007",
        "-1",
        "-0",
        "0.5",
        "2.5",
        "-0.5",
        "-0.4",
    ),
    *(
        "999",
        "2147483647.4",
        "2147483647.5",
        "-2147483648.4",
        "-2147483648.5",
        "5000000000",
    ),
]
EDGE_CASE_PROPORTIONS = [
    *(None, math.nan, math.inf, -math.inf, -1.0, 1.005, 2.675, -0.005, 5000.0),
    *(999.994, 999.995, -999.995, 99_999_999.99, 99_999_999.995),
]
EDGE_CASE_LOCATIONS = [
    *(
        None,
        "",
        " \t",
        "  nORD\xa0",
        "n'dala-EST  12b",
        "Ke\u0301meranie",
        "ÎLES (sud)",
    ),
    *("x" * 100, "x" * 101, "y" * 151, "z" * 201, "a" + " " * 300 + "b"),
]
EDGE_CASE_PERIODS = [
    *(
        None,
        "",
        "T1 2024",
        "Janv. 2025",
        "15 Mai 2024",
        "Mai 1677",
        "Mai 1678",
        "Juin 2261",
    ),
    *(
        "Juin 2262",
        "Mai ٢٠٢٤",
        " AOÛT\xa0 2024 ",
        "aout 2024",
        "February 2024",
        "Mai 2031",
    ),
]
PERIODS = [
    "Décembre 2023",
    "Février 2024",
    "Mars 2024",
    "Juin 2024",
    "Mai 2025",
    "Décembre 2025",
]
FACILITIES = [
    "Centre Alpha",
    "Hôpital Bêta",
    "Poste Gamma",
    "Poste Fermé",
    "Poste Neuf",
]
REGIONS = ["Nord", "Sud", "Île"]
CHECK_RESULTS = [
    '{"result": {"element_count": 12, "unexpected_count": 3, "partial_unexpected_list": ["?"]}}',
    '{"result": {"element_count": 5000000000, "unexpected_count": -1}}',
    '{"result": {"element_count": 12, "unexpected_count": null}}',
    '{"result": {"element_count": "12", "unexpected_count": 3}}',
    '{"result": {"element_count": 12.5, "unexpected_count": true}}',
    '{"result": {"element_count": 12, "unexpected_count": 3}',
    '{"result": {"element_count": 12, "unexpected_count": 3}} and more',
    '{"result": {"element_count": 12, "unexpected_count": 3}}}',
    "{'result': {'element_count': 12, 'unexpected_count': 3}}",
    '[{"result": {"element_count": 12, "unexpected_count": 3}}]',
    *('{"result": 7}', "null", "", None),
]


def _generate_reports(rng: Random) -> list[Record]:
    """Generate reports with at most one edge-case value each, a third of them for one facility."""
    edge_cases = [
        *product(
            ("deces_maternels_total", "deces_geu", AGE_BAND_COLUMNS[0]),
            EDGE_CASE_COUNTERS,
        ),
        *product(
            ("deces_maternels_audites", "deces_maternels_communaute"), ("-2", "50", "1")
        ),
        *product(PROPORTIONS, EDGE_CASE_PROPORTIONS),
        *product(RAW_LOCATION_COLUMNS, EDGE_CASE_LOCATIONS),
        *product(["periode"], EDGE_CASE_PERIODS),
        *product(["source_file"], (None, "unknown", "")),
    ]
    changes = [{column: value} for column, value in edge_cases] + [{}] * 150
    changes += [
        dict.fromkeys(AGE_BAND_COLUMNS, "2000000000"),
        dict(zip(AGE_BAND_COLUMNS, ("-1", "1"))),
    ]
    # 02:30 on 2024-03-31 does not exist in time zones that start daylight saving time then.
    ingestion_times = [
        datetime(2024, 3, 31, 2, 30),
        datetime(2025, 7, 1),
        datetime(2026, 1, 1),
    ]
    rows = []
    for report_id, change in zip(rng.sample(range(1, 5000), len(changes)), changes):
        facility = f"Poste {report_id}" if change else rng.choice(FACILITIES)
        defaults = {column: rng.choice("0000000123") for column in COUNT_COLUMNS}
        defaults |= {
            column: rng.choice((0.0, 50.0, 33.3, 100.0)) for column in PROPORTIONS
        }
        defaults |= {
            "region": rng.choice(["Nord", "Nord", *REGIONS]),
            "periode": rng.choice(PERIODS),
            "source_file": rng.choice("abc"),
            "ingestion_timestamp": rng.choice(ingestion_times)
            - timedelta(seconds=rng.randrange(2)),
        }
        rows.append(report(report_id, facility, **defaults) | change)
    duplicate = rows[-3] | {"formation_sanitaire": "HÔPITAL  bêta"}
    for report_id in range(5000, 5200):
        missing = {PROPORTIONS[2]: rng.choice((None, math.nan))}
        rows.append(
            duplicate
            | missing
            | {"report_id": report_id, "source_file": rng.choice("ab")}
        )
    return rows


def _generate_geography() -> list[Record]:
    change_date = date(2023, 3, 15)
    expired = {"expiration_date": change_date, "is_current": False}
    coords = {"latitude": Decimal("12.34567891"), "longitude": Decimal("-1.5")}
    return [
        geography(1, "Centre Alpha", code_formation="A", **expired, **coords),
        geography(
            2,
            "Centre Alpha",
            region="Sud",
            effective_date=change_date,
            version_no=2,
            **coords,
        ),
        geography(3, "Hôpital Bêta", code_formation="B", latitude=Decimal("95")),
        geography(4, "HOPITAL-beta", code_formation="A", region="Île", province="Cap"),
        geography(
            5, "Poste Gamma", code_formation="", region="Sud", district_sanitaire=""
        ),
        geography(
            6, "Poste Fermé", code_formation="", version_no=4, province="Val", **expired
        ),
        geography(7, "--", region="Désert", effective_date=date(2030, 1, 1)),
        geography(8, "?", effective_date=date(2024, 1, 1), **expired),
        *[geography(key, f"Case {key}", region=f"Zone {key}") for key in range(10, 19)],
    ]


def _generate_facts(rng: Random, cause_keys: tuple[int, ...]) -> list[Record]:
    """Generate sparse facts, including orphaned dimension keys and a few extreme values."""

    def random_rate() -> Decimal | None:
        return rng.choice(
            [None, *(Decimal(rng.randrange(15000)) / 100 for _ in range(4))]
        )

    geo_keys = [1, 2, 3, 4, 5, 6, 8, *range(10, 19), 20_000]
    date_keys = [month(y, m)["date_key"] for y in (2023, 2024) for m in range(1, 13)][
        :15
    ]
    rows = []
    for geo_key, date_key, cause_key in product(
        geo_keys, [*date_keys, 20230228], cause_keys
    ):
        if rng.random() < (0.8 if geo_key < 10 else 0.1):
            is_hospital_in_march = (geo_key, date_key) == (3, 20240301)
            measures = {
                "deces_0_6_jours": rng.choice((0, 0, 1, 2, 3, -1)) * (geo_key != 4),
                "deces_7_28_jours": rng.choice((0, 0, 1)) * (geo_key != 4),
                "nombre_deces": (
                    900 if is_hospital_in_march else rng.choice((0, 0, 1, 2))
                ),
                "deces_audites": rng.choice((0, 0, 1, -1)),
                "deces_communaute": rng.choice((0, 1)),
                "taux_mortalite_neonatale": random_rate(),
                "taux_mortalite": random_rate(),
                "taux_audit_deces_maternels": random_rate(),
                "couverture_cpn1_trimestre1": random_rate(),
                "completude_donnees": random_rate(),
                "taux_remplissage": Decimal("93.70"),
                "batch_id": rng.choice(("earlier", None)),
            }
            rows.append(
                make_fact(
                    len(rows) + 1, geo_key, date_key, cause_key=cause_key, **measures
                )
            )
    max_counts = dict.fromkeys(
        ("deces_0_6_jours", "deces_7_28_jours", "nombre_deces"), 2**31 - 1
    )
    mixed_sign_counts = {"deces_0_6_jours": 3, "deces_7_28_jours": -2}
    return rows + [
        make_fact(9001, 10, 20210601, **max_counts),
        make_fact(
            9002,
            11,
            20210601,
            taux_mortalite_neonatale=Decimal("40000000"),
            **mixed_sign_counts,
        ),
    ]


def _generate_job_runs(rng: Random) -> list[Record]:
    durations = [None, -60, 0, 0.25, 600, 14_400, 14_400.5, 14_401, 90_000]
    rows = []
    for status, duration in product(
        ("success", "failed", "running", "partial", "Failed"), durations
    ):
        start = datetime(2025, 10, 26) + timedelta(hours=rng.randrange(4))
        changes = {
            "job_name": rng.choice(("load", "load", "backup")) if duration else status,
            "end_time": (
                None if duration is None else start + timedelta(seconds=duration)
            ),
            "records_processed": rng.choice((None, 7, 2**31 - 1)),
            "records_failed": rng.choice((None, 2)),
        }
        rows.append(
            make_job_run(
                f"run-{len(rows)}", start_time=start, run_status=status, **changes
            )
        )
    return rows


def _generate_checks(rng: Random, runs: list[Record]) -> list[Record]:
    offsets = [None, -0.000001, 0, 0.9, 14_400, 14_400.000001, 86_400, 260_000]
    rows = []
    for result, offset in product(CHECK_RESULTS, offsets):
        run = rng.choice([runs[0], rng.choice(runs)])
        changes = {
            "check_name": rng.choice(("nulls", "ranges")),
            "check_timestamp": (
                None if offset is None else run["start_time"] + timedelta(0, offset)
            ),
            "check_passed": rng.choice((False, False, True, None)),
            "validation_result": result,
        }
        run_id = rng.choice([run["run_id"]] * 8 + [None, "RUN-0"])
        rows.append(make_check(f"check-{len(rows)}", run_id, **changes))
    return rows


def _generate_rules() -> list[Record]:
    suffixes = ("not_be_null", "be_in_set", "be_between")
    rule_types = [f"expect_column_values_to_{suffix}" for suffix in suffixes]
    columns = ["region", "deces_geu", PROPORTIONS[0], "Region", "report_id", None]
    rule_params = [
        {"value_set": ["Nord", "0", None], "min_value": 0.0, "max_value": 2.0},
        {"value_set": None, "min_value": None, "max_value": None},
    ]
    return [
        dict(
            rule_id=n,
            suite_name="all",
            expectation_type=rule_type,
            checked_column=column,
            **params,
        )
        for n, (rule_type, column, params) in enumerate(
            product([*rule_types, "unheard_of"], columns, rule_params)
        )
    ]


def generate_edge_case_tables() -> dict[str, list[Record]]:
    """Generate deterministic rows for every input table except the workbooks."""
    rng = Random(7)
    runs = _generate_job_runs(rng)
    months = [month(2023, month_no) for month_no in range(1, 13) if month_no != 5]
    holidays = [
        (date(2024, 5, 1), "Fête"),
        (date(2024, 5, 1), None),
        (date(2020, 1, 1), "Jadis"),
    ]
    return {
        "raw_reports": _generate_reports(rng),
        "geo_dimension": _generate_geography(),
        "time_dimension": [
            month(2021, 6),
            *months,
            month(2024, 2, nom_mois=None),
            month(2024, 3),
        ],
        "death_causes": [
            cause for cause in causes() if cause["code_cause"] != "eclampsie"
        ],
        "neonatal_facts": _generate_facts(rng, (1,)),
        "maternal_facts": _generate_facts(rng, (1, 3, 4, 5, 6, 11)),
        "indicator_facts": _generate_facts(rng, (1,)),
        "load_runs": runs,
        "quality_checks": _generate_checks(rng, runs),
        "expectation_rules": _generate_rules(),
        "public_holidays": [
            {"holiday_date": day, "holiday_name": name} for day, name in holidays
        ],
    }
