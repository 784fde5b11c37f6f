"""ICU unit stays: demographic and outcome reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.numeric import leading_number
from tidewater.sources.tables import read_table

ALIVE, EXPIRED = "Alive", "Expired"


def load_patients(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "patients")


def age_by_gender(patients: DataFrame) -> DataFrame:
    """Per gender text: mean age (leading digits, else 0), text min/max age, stays.

    Ages are text such as ``'> 89'``; the mean reads the leading digits and
    counts other non-NULL text as 0, while min and max compare the text.
    """
    return patients.groupBy("gender").agg(
        F.avg(leading_number(F.col("age"))).alias("avg_age"),
        F.min("age").alias("min_age"), F.max("age").alias("max_age"),
        F.count(F.lit(1)).alias("patient_count"))


def outcome_by_unittype(patients: DataFrame) -> DataFrame:
    """Per unit type: stays, stays with a known outcome, deaths and the death share."""
    status = F.col("hospitaldischargestatus")
    return (patients.groupBy("unittype").agg(
        F.count(F.lit(1)).alias("stays"),
        F.count_if(status.isin(ALIVE, EXPIRED)).alias("known"),
        F.count_if(status == EXPIRED).alias("expired"))
        .withColumn("expired_share",
                    F.try_divide(F.col("expired"), F.col("known")).cast("double")))


def stay_length(patients: DataFrame) -> DataFrame:
    """Per hospital: stays and mean unit and hospital length of stay in hours."""
    hospital_minutes = F.col("hospitaldischargeoffset") - F.col("hospitaladmitoffset")
    return patients.groupBy("hospitalid").agg(
        F.count(F.lit(1)).alias("stays"),
        F.avg(F.col("unitdischargeoffset") / 60.0).alias("avg_unit_hours"),
        F.avg(hospital_minutes / 60.0).alias("avg_hospital_hours"))


def multi_unit_stays(patients: DataFrame) -> DataFrame:
    """Hospital stays with two or more unit stays, their highest visit number and outcome."""
    return (patients.groupBy("patienthealthsystemstayid").agg(
        F.count(F.lit(1)).alias("unit_stays"),
        F.max("unitvisitnumber").alias("max_visit"),
        F.coalesce(F.bool_or(F.col("hospitaldischargestatus") == EXPIRED), F.lit(False))
        .alias("expired"))
        .where(F.col("unit_stays") >= 2))


def hospital_benchmark(patients: DataFrame) -> DataFrame:
    """Deaths per hospital against the number expected from its patients.

    Stays of the same age group and admission diagnosis form a class, whose share of deaths
    over all hospitals is what each of its stays adds to the expected number. Stays are
    counted per hospital and class first, so the join sees counts instead of stays.
    """
    age = F.col("age").try_cast("int")
    group = (F.when(F.col("age") == "> 89", "70 or over").when(~F.col("age").rlike("^[0-9]+$"), "unknown")
             .when(age < 50, "under 50").when(age < 70, "50 to 69")
             .when(F.col("age").isNotNull(), "70 or over").otherwise("unknown"))
    counts = (patients.where(F.col("hospitaldischargestatus").isin(ALIVE, EXPIRED))
              .groupBy("hospitalid", group.alias("age_group"), "apacheadmissiondx")
              .agg(F.count(F.lit(1)).alias("stays"),
                   F.count_if(F.col("hospitaldischargestatus") == EXPIRED).alias("deaths")))
    classes = counts.groupBy(F.col("age_group").alias("of_age"), F.col("apacheadmissiondx").alias("of_dx")
                             ).agg((F.sum("deaths") / F.sum("stays")).alias("share"))
    same = (F.col("age_group") == F.col("of_age")) & F.col("apacheadmissiondx").eqNullSafe(F.col("of_dx"))
    return (counts.join(classes, same).groupBy("hospitalid").agg(
        F.sum("stays").alias("stays"), F.sum("deaths").alias("deaths"),
        F.sum(F.col("stays") * F.col("share")).alias("expected"))
        .withColumn("ratio", F.try_divide("deaths", "expected")))


def patients_hospital_benchmark(spark: SparkSession, base_dir: str) -> DataFrame:
    return hospital_benchmark(load_patients(spark, base_dir))


def patients_age_by_gender(spark: SparkSession, base_dir: str) -> DataFrame:
    return age_by_gender(load_patients(spark, base_dir))


def patients_outcome_by_unittype(spark: SparkSession, base_dir: str) -> DataFrame:
    return outcome_by_unittype(load_patients(spark, base_dir))


def patients_stay_length(spark: SparkSession, base_dir: str) -> DataFrame:
    return stay_length(load_patients(spark, base_dir))


def patients_multi_unit_stays(spark: SparkSession, base_dir: str) -> DataFrame:
    return multi_unit_stays(load_patients(spark, base_dir))


# Check SQL (DuckDB dialect) over the raw ``patients`` table ---------------

PATIENTS_AGE_BY_GENDER_SQL = r"""
SELECT gender,
       avg(CASE WHEN age IS NULL THEN NULL
                WHEN regexp_matches(age, '^\d') THEN CAST(regexp_extract(age, '^(\d+)', 1) AS DOUBLE)
                ELSE 0 END) AS avg_age,
       min(age) AS min_age, max(age) AS max_age, count(*) AS patient_count
FROM patients GROUP BY gender
"""

PATIENTS_OUTCOME_BY_UNITTYPE_SQL = """
SELECT unittype, count(*) AS stays,
       count(*) FILTER (WHERE hospitaldischargestatus IN ('Alive', 'Expired')) AS known,
       count(*) FILTER (WHERE hospitaldischargestatus = 'Expired') AS expired,
       CAST(count(*) FILTER (WHERE hospitaldischargestatus = 'Expired') AS DOUBLE)
         / nullif(count(*) FILTER (WHERE hospitaldischargestatus IN ('Alive', 'Expired')), 0)
         AS expired_share
FROM patients GROUP BY unittype
"""

PATIENTS_STAY_LENGTH_SQL = """
SELECT hospitalid, count(*) AS stays, avg(unitdischargeoffset / 60.0) AS avg_unit_hours,
       avg((hospitaldischargeoffset - hospitaladmitoffset) / 60.0) AS avg_hospital_hours
FROM patients GROUP BY hospitalid
"""

PATIENTS_MULTI_UNIT_STAYS_SQL = """
SELECT patienthealthsystemstayid, count(*) AS unit_stays, max(unitvisitnumber) AS max_visit,
       coalesce(bool_or(hospitaldischargestatus = 'Expired'), false) AS expired
FROM patients GROUP BY patienthealthsystemstayid HAVING count(*) >= 2
"""

PATIENTS_HOSPITAL_BENCHMARK_SQL = r"""
WITH stays AS (
  SELECT hospitalid, apacheadmissiondx AS dx, hospitaldischargestatus = 'Expired' AS died,
         CASE WHEN age = '> 89' THEN 3 WHEN age IS NULL OR NOT regexp_full_match(age, '[0-9]+') THEN 4
              WHEN CAST(age AS INT) < 50 THEN 1 WHEN CAST(age AS INT) < 70 THEN 2 ELSE 3 END AS ages
  FROM patients WHERE hospitaldischargestatus IN ('Alive', 'Expired')),
shares AS (
  SELECT *, avg(CAST(died AS INT)) OVER (PARTITION BY ages, dx) AS share FROM stays)
SELECT hospitalid, count(*) AS stays, count(*) FILTER (died) AS deaths, sum(share) AS expected,
       count(*) FILTER (died) / nullif(sum(share), 0) AS ratio
FROM shares GROUP BY hospitalid
"""
