"""Declared schemas of the raw tables and the fixed lookup values.

Every reader in the library passes one of these schemas so that no job pays
for schema inference and every job sees the same column types.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 28 columns of an incident extract, in file order.
INCIDENT_SCHEMA = T.StructType(
    [
        T.StructField("dr_no", T.LongType()),
        T.StructField("date_rptd", T.StringType()),
        T.StructField("date_occ", T.StringType()),
        T.StructField("time_occ", T.IntegerType()),
        T.StructField("area", T.IntegerType()),
        T.StructField("area_name", T.StringType()),
        T.StructField("rpt_dist_no", T.IntegerType()),
        T.StructField("part_1_2", T.IntegerType()),
        T.StructField("crm_cd", T.IntegerType()),
        T.StructField("crm_cd_desc", T.StringType()),
        T.StructField("mocodes", T.StringType()),
        T.StructField("vict_age", T.IntegerType()),
        T.StructField("vict_sex", T.StringType()),
        T.StructField("vict_descent", T.StringType()),
        T.StructField("premis_cd", T.IntegerType()),
        T.StructField("premis_desc", T.StringType()),
        T.StructField("weapon_used_cd", T.IntegerType()),
        T.StructField("weapon_desc", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("status_desc", T.StringType()),
        T.StructField("crm_cd_1", T.IntegerType()),
        T.StructField("crm_cd_2", T.IntegerType()),
        T.StructField("crm_cd_3", T.IntegerType()),
        T.StructField("crm_cd_4", T.IntegerType()),
        T.StructField("location", T.StringType()),
        T.StructField("cross_street", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
    ]
)

INCIDENT_COLUMNS = [f.name for f in INCIDENT_SCHEMA.fields]

# One yearly ZIP income list; the census year is not a column of the file.
INCOME_SCHEMA = T.StructType(
    [
        T.StructField("zip_code", T.IntegerType()),
        T.StructField("community", T.StringType()),
        T.StructField("estimated_median_income", T.StringType()),
    ]
)

# Coordinate-to-ZIP list; zipcode is raw text such as '90011-1234'.
GEOCODE_SCHEMA = T.StructType(
    [
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("zipcode", T.StringType()),
    ]
)

# Police stations: x is the longitude and y the latitude.
STATION_SCHEMA = T.StructType(
    [
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("fid", T.IntegerType()),
        T.StructField("division", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("prec", T.IntegerType()),
    ]
)

# Census years that have a ZIP income list.
INCOME_YEARS = (2015, 2017, 2019, 2021)

# Victim descent codes and their labels, as published with the crime data.
DESCENT_LABELS = {
    "A": "Other Asian",
    "B": "Black",
    "C": "Chinese",
    "D": "Cambodian",
    "F": "Filipino",
    "G": "Guamanian",
    "H": "Hispanic/Latin/Mexican",
    "I": "American Indian/Alaskan Native",
    "J": "Japanese",
    "K": "Korean",
    "L": "Laotian",
    "O": "Other",
    "P": "Pacific Islander",
    "S": "Samoan",
    "U": "Hawaiian",
    "V": "Vietnamese",
    "W": "White",
    "X": "Unknown",
    "Z": "Asian Indian",
}
