"""Claim classification: surgical procedure category and facility.

The category is an exact match of (procedure type, procedure code) against
the category code sets, done as a broadcast left join to a small code table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.operators.joins import is_small, maybe_broadcast

# Surgical procedure categories and their codes: for each category, the CPT4
# codes, then the ICD9 codes, space-separated. Hip replacement has its own
# CPT4 list, the repeated back-surgery code 22630 is listed once and no code is
# empty; the codes 5550 and 85,2 are kept as delivered.
PROCEDURE_CATEGORIES = (
    ("tonsillectomy",
     "42820 42821 42825 42826 42860",
     "28.2 28.3 28.4"),
    ("bariatricWeightLossSurgery",
     "43644 43645 43770 43771 43772 43773 43774 43842 43843 43845 43846 43847 43848 "
     "43886 43887 43888",
     "44.68 44.93 44.94 44.95 44.96 44.97 44.98"),
    ("hysterectomyAbdominal",
     "51925 58150 58152 58180 58200 58210 58240 58541 58542 58543 58544 58951 58953 "
     "58954 58956 59135 59525",
     "68.3 68.31 68.39 68.4 68.41 68.49 68.6 68.61 68.69 68.8 68.9"),
    ("hysterectomyVaginal",
     "58260 58262 58263 58267 58270 58275 58280 58285 58290 58291 58292 58293 58294 "
     "58548 5550 58552 58553 58554",
     "68.5 68.51 68.59 68.7 68.71 68.79"),
    ("cholecystectomyOpen",
     "47600 47605 47610 47612 47620",
     "51.12 51.22"),
    ("cholecystectomyLaparoscopic",
     "47562 47563 47564",
     "51.23 51.24"),
    ("backSurgery",
     "22220 22222 22224 22532 22533 22548 22551 22554 22556 22558 22590 22595 22600 "
     "22610 22612 22630 22633 22830 22856 22857 22861 22862 22864 22865 63001 63003 "
     "63005 63011 63012 63015 63016 63017 63020 63030 63040 63042 63045 63046 63047 "
     "63050 63051 63055 63056 63064 63075 63077 63081 63085 63087 63090 63101 63102 "
     "S2348 S2350",
     "03.02 03.09 80.50 80.5 80.51 80.52 80.53 80.54 80.59 81.0 81.00 81.01 81.02 81.03 "
     "81.04 81.05 81.06 81.07 81.08 81.3 81.30 81.31 81.32 81.33 81.34 81.35 81.36 "
     "81.37 81.38 81.39 81.6 81.62 81.63 81.64 81.65 81.66 84.60 84.6 84.61 84.62 84.63 "
     "84.64 84.65 84.66 84.67 84.68 84.69 84.80 84.8 84.81 84.82 84.83 84.84 84.85"),
    ("pci",
     "92920 92924 92928 92933 92937 92941 92943 92980 92982 92995 G0290",
     "00.66 36.06 36.07"),
    ("cardiacCath",
     "93451 93452 93453 93456 93457 93458 93459 93460 93461",
     "37.21 37.22 37.23 88.55 88.56 88.57"),
    ("cabg",
     "33510 33511 33512 33513 33514 33516 33517 33518 33519 33521 33522 33523 33533 "
     "33534 33535 33536 S2205 S2206 S2207 S2208 S2209",
     "36.10 36.1 36.11 36.12 36.13 36.14 36.15 36.16 36.17 36.19 36.2"),
    ("prostatectomy",
     "52601 52630 52647 52648 55801 55810 55812 55815 55821 55831 55840 55842 55845 55866",
     "60.2 60.21 60.29 60.3 60.4 60.5 60.6 60.61 60.62 60.69"),
    ("totalHipReplacement",
     "27130 27132 27134",
     "00.70 81.51 81.53"),
    ("totalKneeReplacement",
     "27446 27447 27486 27487",
     "00.80 81.54 81.55"),
    ("carotidEndarterectomy",
     "34001 35001 35301 35501 35601",
     "38.12"),
    ("bilateralMastectomy",
     "",
     "85.42 85.44 85.46 85.48"),
    ("unilateralMastectomy",
     "19180 19200 19220 19240 19303 19304 19305 19306 19307",
     "85.41 85.43 85.47"),
    ("lumpectomy",
     "19120 19125 19301 19302",
     "85,2 85.20 85.21 85.22 85.23 85.24 85.25"),
)
CODE_TYPES = ("CPT4", "ICD9")


def category_code_rows(categories=PROCEDURE_CATEGORIES):
    """(category, code type, code) triples of the code sets."""
    rows = []
    for name, cpt4, icd9 in categories:
        for code_type, codes in zip(CODE_TYPES, (cpt4, icd9)):
            rows.extend((name, code_type, code) for code in codes.split())
    return rows


def category_code_table(spark: SparkSession, categories=PROCEDURE_CATEGORIES) -> DataFrame:
    """The code sets as a small table; callers may supply their own."""
    return spark.createDataFrame(category_code_rows(categories),
                                 "category string, code_type string, code string")


def classify_procedure(lines: DataFrame, code_table: DataFrame | None = None,
                       type_col: str = "svc_procedure_type",
                       code_col: str = "svc_procedure_code",
                       out_col: str = "selected_procedure_type") -> DataFrame:
    """``out_col`` = the category whose set holds (type, code) exactly, else ''."""
    # The built-in code sets have a few hundred rows; a caller's table is
    # counted before it is broadcast.
    builtin = code_table is None
    table = category_code_table(lines.sparkSession) if builtin else code_table
    side = table.select(F.col("code_type").alias("_cat_type"), F.col("code").alias("_cat_code"),
                        F.col("category").alias("_cat"))
    side = maybe_broadcast(side, builtin or is_small(side))
    joined = lines.join(side, (lines[type_col] == side["_cat_type"])
                        & (lines[code_col] == side["_cat_code"]), "left")
    return joined.select(*[F.col(f"`{c}`") for c in lines.columns],
                         F.coalesce(F.col("_cat"), F.lit("")).alias(out_col))


def facility(claim_type: str = "rev_claim_type", provider_name: str = "prv_first_name"):
    """Provider name for institutional (UB04, any case) claims, else 'Other'."""
    return (F.when(F.upper(F.col(claim_type)) == F.lit("UB04"), F.col(provider_name))
             .otherwise(F.lit("Other")))


def derive_facility(lines: DataFrame) -> DataFrame:
    return lines.withColumn("facility", facility())


def annotate_claims(lines: DataFrame, code_table: DataFrame | None = None) -> DataFrame:
    """Procedure category, facility, and duplicate and reversal flags ('N')."""
    return (classify_procedure(lines, code_table)
            .withColumns({"facility": facility(),
                          "duplicate_flag": F.lit("N"),
                          "reversal_flag": F.lit("N")}))
