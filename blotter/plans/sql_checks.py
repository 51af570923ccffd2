"""Shared pieces of the DuckDB statements that check the jobs.

Each job module keeps its own statement beside its code; these fragments
spell out the common steps the same way in every statement.
"""

# All incident rows of both extracts.
INCIDENTS_CTE = (
    "incidents AS (SELECT * FROM crime_extract_2010_2019 "
    "UNION ALL SELECT * FROM crime_extract_2020_on)"
)

# Every report once, from the recent extract if it is there.
REPORTS_CTE = """reports AS (
  SELECT DISTINCT ON (dr_no) * FROM (
    SELECT *, 1 AS recent FROM crime_extract_2020_on
    UNION ALL SELECT *, 0 FROM crime_extract_2010_2019) ORDER BY dr_no, recent DESC)"""

LOCATED = "(lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND lat <> 0 AND lon <> 0)"


def us_date(column: str) -> str:
    """A US date-time text column read as a date, null when unreadable."""
    return (
        f"(CASE WHEN regexp_matches({column}, "
        "'^[0-9]{2}/[0-9]{2}/[0-9]{4} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)$') "
        f"THEN try_strptime({column}, '%m/%d/%Y %I:%M:%S %p')::DATE END)"
    )


def valid_time(column: str) -> str:
    return f"({column} BETWEEN 0 AND 2359 AND {column} % 100 < 60)"


def hour_of(column: str) -> str:
    return f"(CASE WHEN {valid_time(column)} THEN CAST(floor({column} / 100) AS INTEGER) END)"


def minute_of(column: str) -> str:
    return f"(CASE WHEN {valid_time(column)} THEN CAST({column} % 100 AS INTEGER) END)"


def part_of_day(hour: str) -> str:
    return (
        f"(CASE WHEN {hour} IS NULL THEN NULL WHEN {hour} >= 5 AND {hour} < 12 THEN 'Morning' "
        f"WHEN {hour} >= 12 AND {hour} < 17 THEN 'Afternoon' "
        f"WHEN {hour} >= 17 AND {hour} < 21 THEN 'Evening' ELSE 'Night' END)"
    )


def money(column: str) -> str:
    return f"TRY_CAST(regexp_replace({column}, '[$,]', '', 'g') AS DOUBLE)"


def first_zip(column: str) -> str:
    return f"TRY_CAST(NULLIF(regexp_extract({column}, '^([0-9]+)', 1), '') AS INTEGER)"


def vincenty_ctes(source: str, iterations: int = 10) -> str:
    """CTEs that add `km`, the WGS-84 geodesic distance, to the rows of
    `source` (which has lat1, lon1, lat2, lon2 in degrees), by a fixed
    number of Vincenty iterations written out step by step.  The final CTE
    is named `measured`."""
    f = "(1.0::DOUBLE / 298.257223563::DOUBLE)"
    a = "(6378.137::DOUBLE)"
    b = f"((1 - {f}) * {a})"
    ctes = [
        f"v0 AS MATERIALIZED (SELECT *, radians(lon2 - lon1) AS L_, "
        f"atan((1 - {f}) * tan(radians(lat1))) AS U1_, "
        f"atan((1 - {f}) * tan(radians(lat2))) AS U2_, radians(lon2 - lon1) AS lam_ FROM {source})"
    ]

    def step(i: int) -> list[str]:
        return [
            f"s{i} AS MATERIALIZED (SELECT *, sqrt(pow(cos(U2_) * sin(lam_), 2) + pow(cos(U1_) * sin(U2_) - "
            f"sin(U1_) * cos(U2_) * cos(lam_), 2)) AS ss_, "
            f"sin(U1_) * sin(U2_) + cos(U1_) * cos(U2_) * cos(lam_) AS cs_ FROM v{i})",
            f"t{i} AS MATERIALIZED (SELECT *, atan2(ss_, cs_) AS sg_, CASE WHEN ss_ = 0 THEN 0 "
            f"ELSE cos(U1_) * cos(U2_) * sin(lam_) / ss_ END AS sa_ FROM s{i})",
            f"u{i} AS MATERIALIZED (SELECT *, 1 - sa_ * sa_ AS c2a_ FROM t{i})",
            f"w{i} AS MATERIALIZED (SELECT *, CASE WHEN c2a_ = 0 THEN 0 ELSE cs_ - 2 * sin(U1_) * sin(U2_) / c2a_ "
            f"END AS c2sm_, {f} / 16 * c2a_ * (4 + {f} * (4 - 3 * c2a_)) AS C_ FROM u{i})",
        ]

    for i in range(iterations):
        ctes += step(i)
        ctes.append(
            f"v{i + 1} AS MATERIALIZED (SELECT * EXCLUDE (ss_, cs_, sg_, sa_, c2a_, c2sm_, C_, lam_), "
            f"L_ + (1 - C_) * {f} * sa_ * (sg_ + C_ * ss_ * (c2sm_ + C_ * cs_ * "
            f"(-1 + 2 * c2sm_ * c2sm_))) AS lam_ FROM w{i})"
        )
    ctes += step(iterations)
    u2 = f"(c2a_ * ({a} * {a} - {b} * {b}) / ({b} * {b}))"
    big_a = f"(1 + {u2} / 16384 * (4096 + {u2} * (-768 + {u2} * (320 - 175 * {u2}))))"
    big_b = f"({u2} / 1024 * (256 + {u2} * (-128 + {u2} * (74 - 47 * {u2}))))"
    delta = (f"({big_b} * ss_ * (c2sm_ + {big_b} / 4 * (cs_ * (-1 + 2 * c2sm_ * c2sm_) - "
             f"{big_b} / 6 * c2sm_ * (-3 + 4 * ss_ * ss_) * (-3 + 4 * c2sm_ * c2sm_))))")
    ctes.append(
        f"measured AS MATERIALIZED (SELECT * EXCLUDE (L_, U1_, U2_, lam_, ss_, cs_, sg_, sa_, c2a_, c2sm_, C_), "
        f"CASE WHEN abs(lat1) > 90 OR abs(lat2) > 90 THEN NULL WHEN ss_ = 0 THEN 0.0 "
        f"ELSE {b} * {big_a} * (sg_ - {delta}) END AS km FROM w{iterations})"
    )
    return ",\n".join(ctes)
