"""Reports on how patients' care runs together and over time: medications, payers, joint conditions, survival.

A monitored patient can hold a large share of all rows. So orders over time are worked out in pieces
(:mod:`carelake.operators.sequences`), and a patient's pairs of conditions in blocks.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.functions.columns import col_ci
from carelake.functions.scalar import utc_date
from carelake.operators.sequences import time_piece, with_earlier_max, with_earlier_sum
from carelake.plans.silver import silver_encounters
from carelake.sources.raw import read_raw

#: The last day of the records. What is still going on then counts up to this day.
END_OF_STUDY = date(2025, 6, 30)
#: Conditions of one patient that are paired with each other in one row.
CODES_PER_BLOCK = 64


def peak_concurrent_medications(medications: DataFrame) -> DataFrame:
    """Per patient, the most medications taken at one moment and when that was first reached, to find polypharmacy.

    A prescription counts from START up to, but not including, STOP, or without end when STOP is NULL. Overlapping
    prescriptions of one CODE are one medication. Rows without patient, start or code, and those that stop before they
    start or as they start, do not count.
    """
    start, stop = F.unix_micros(col_ci(medications, "START")), F.unix_micros(col_ci(medications, "STOP"))
    never = F.lit(2**63 - 1)
    taken = medications.select(
        col_ci(medications, "PATIENT").alias("patient_id"), col_ci(medications, "CODE").alias("code"), start.alias("start"), F.coalesce(stop, never).alias("stop")
    )
    taken = taken.where("patient_id IS NOT NULL AND code IS NOT NULL AND stop > start")
    taken = taken.groupBy("patient_id", "code", "start").agg(F.max("stop").alias("stop"))
    # A prescription adds what reaches beyond all that started before it, so the parts of one code never overlap.
    parts = with_earlier_max(taken, ["patient_id", "code"], time_piece(F.col("start")), ["start"], "stop", "covered").where("covered IS NULL OR stop > covered")
    changes = F.array(F.struct(F.greatest("start", "covered").alias("at"), F.lit(1).alias("change")), F.struct(F.col("stop").alias("at"), F.lit(-1).alias("change")))
    moments = parts.select("patient_id", F.inline(changes)).where(F.col("at") < never)
    moments = moments.groupBy("patient_id", "at").agg(F.sum("change").alias("change")).where("change != 0")
    counted = with_earlier_sum(moments, ["patient_id"], time_piece(F.col("at")), ["at"], "change", "before")
    best = F.max(F.struct((F.col("before") + F.col("change")).alias("count"), (-F.col("at")).alias("earliest")))
    return counted.groupBy("patient_id").agg(best.alias("peak")).select(
        "patient_id", F.col("peak.count").alias("peak_count"), F.timestamp_micros(-F.col("peak.earliest")).alias("peak_from")
    )


def patient_payer_history(encounters: DataFrame) -> DataFrame:
    """Per patient, the periods of consecutive visits under one payer.

    ``encounters`` are cleaned visits. They are ordered by start, then payer, with those without a payer last; being
    without one counts as a payer of its own. A period ends when the patient's next one begins.
    """
    visits = encounters.groupBy("patient_id", F.col("start_time").alias("start"), "payer_id").agg(F.count("*").alias("visits"))
    # Visits compare like their order, so the greatest of the earlier ones is the one just before.
    visits = visits.withColumn("visit", F.struct("start", F.col("payer_id").isNull().alias("unpaid"), "payer_id"))
    piece = time_piece(F.unix_micros("start"))
    visits = with_earlier_max(visits, ["patient_id"], piece, ["visit"], "visit", "last")
    visits = visits.withColumn("new", (F.col("last").isNull() | ~F.col("last.payer_id").eqNullSafe(F.col("payer_id"))).cast("int"))
    visits = with_earlier_sum(visits, ["patient_id"], piece, ["visit"], "new", "before")
    number = (F.col("before") + F.col("new")).cast("int").alias("period_no")
    periods = visits.groupBy("patient_id", number).agg(
        F.first("payer_id").alias("payer_id"), F.min("start").alias("valid_from"), F.sum("visits").alias("encounter_count")
    )
    following = periods.select("patient_id", (F.col("period_no") - 1).alias("period_no"), F.col("valid_from").alias("valid_to"))
    return periods.join(following, ["patient_id", "period_no"], "left").select(
        "patient_id", "period_no", "payer_id", "valid_from", "valid_to", "encounter_count"
    )


def condition_pairs(conditions: DataFrame) -> DataFrame:
    """For every two conditions that a patient has both of, how many do, and by what factor that exceeds chance."""
    held = conditions.select(col_ci(conditions, "PATIENT").alias("patient"), col_ci(conditions, "CODE").alias("code")).dropna().distinct()
    # A patient has each condition once here, so even the longest list is bounded by the number of codes.
    place = F.row_number().over(Window.partitionBy("patient").orderBy("code")) - 1
    blocks = held.withColumn("block", F.floor(place / CODES_PER_BLOCK)).groupBy("patient", "block").agg(F.sort_array(F.collect_list("code")).alias("codes"))
    last = F.max("block").over(Window.partitionBy("patient"))
    lower = blocks.withColumn("last", last).select("patient", F.explode(F.sequence("block", "last")).alias("block"), F.col("codes").alias("lower"))
    both = lower.join(blocks, ["patient", "block"]).select(F.explode("lower").alias("code_a"), "codes")
    both = both.select("code_a", F.explode("codes").alias("code_b")).where("code_a < code_b")
    both = both.groupBy("code_a", "code_b").agg(F.count("*").alias("patients_both"))
    patients = held.groupBy("code").agg(F.count("*").alias("patients"))
    for side in ("a", "b"):
        both = both.join(patients.toDF(f"code_{side}", f"patients_{side}"), f"code_{side}")
    everyone = conditions.select(F.count_distinct(col_ci(conditions, "PATIENT")).alias("everyone"))
    lift = F.col("patients_both").cast("double") * everyone.scalar() / (F.col("patients_a").cast("double") * F.col("patients_b"))
    return both.select("code_a", "code_b", "patients_a", "patients_b", "patients_both", lift.alias("lift"))


def medication_adherence(medications: DataFrame, end: date = END_OF_STUDY) -> DataFrame:
    """Per patient and medication, the share of days between first and last supply that prescriptions cover.

    A prescription covers the UTC days from START up to, but not including, STOP, and none from ``end`` on. Days that
    several prescriptions cover count once. ``longest_gap`` is the longest run of days without supply in between.
    """
    start, stop, last = F.unix_date(utc_date(col_ci(medications, "START"))), F.unix_date(utc_date(col_ci(medications, "STOP"))), F.unix_date(F.lit(end))
    days = medications.select(
        col_ci(medications, "PATIENT").alias("patient_id"), col_ci(medications, "CODE").alias("code"), start.alias("start"), F.least(F.coalesce(stop, last), last).alias("stop")
    )
    days = days.where("patient_id IS NOT NULL AND code IS NOT NULL AND stop > start").groupBy("patient_id", "code", "start").agg(F.max("stop").alias("stop"))
    days = with_earlier_max(days, ["patient_id", "code"], F.floor(F.col("start") / 30), ["start"], "stop", "covered")
    added = F.greatest(F.col("stop") - F.greatest("start", "covered"), F.lit(0))
    found = days.groupBy("patient_id", "code").agg(
        F.date_from_unix_date(F.min("start")).alias("first_day"),
        F.date_from_unix_date(F.max("stop") - 1).alias("last_day"),
        F.sum(added).cast("int").alias("covered_days"),
        F.max(F.greatest(F.col("start") - F.col("covered"), F.lit(0))).alias("longest_gap"),
    )
    return found.withColumn("adherence", F.col("covered_days") / (F.datediff("last_day", "first_day") + 1))


def survival_after_diagnosis(conditions: DataFrame, patients: DataFrame, end: date = END_OF_STUDY) -> DataFrame:
    """Per condition, the share of patients alive so many days after their first diagnosis (Kaplan-Meier estimate).

    Patients are followed to their death or to ``end``. Until then the living count as at risk, so they do not distort the
    share. Patients that ``patients`` lacks, deaths before the diagnosis and later diagnoses are left out. There is
    one row per condition and number of ``days`` after which somebody died.
    """
    first = conditions.groupBy(col_ci(conditions, "CODE").alias("code"), col_ci(conditions, "PATIENT").alias("patient")).agg(F.min(col_ci(conditions, "START")).alias("diagnosis"))
    lives = patients.groupBy(col_ci(patients, "Id").alias("patient")).agg(F.min(col_ci(patients, "DEATHDATE")).alias("death"))
    followed = first.join(lives, "patient").where((F.col("diagnosis") <= F.lit(end)) & (F.col("death").isNull() | (F.col("death") >= F.col("diagnosis"))))
    died = F.coalesce(F.col("death") <= F.lit(end), F.lit(False))
    days = F.datediff(F.when(died, F.col("death")).otherwise(F.lit(end)), "diagnosis").alias("days")
    # From here on a condition has at most one row for each day of the study.
    ends = followed.groupBy("code", days).agg(F.count("*").alias("patients"), F.count_if(died).alias("deaths"))
    by_code = Window.partitionBy("code")
    ends = ends.withColumn("at_risk", F.sum("patients").over(by_code.orderBy(F.desc("days")))).where("deaths > 0")
    survival = F.product(1 - F.col("deaths") / F.col("at_risk")).over(by_code.orderBy("days"))
    return ends.select("code", "days", "at_risk", "deaths", survival.alias("survival"))


def report_peak_medications(spark: SparkSession, source_dir: str) -> DataFrame:
    return peak_concurrent_medications(read_raw(spark, source_dir, "medications"))


def report_payer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return patient_payer_history(silver_encounters(read_raw(spark, source_dir, "encounters")))


def report_condition_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    return condition_pairs(read_raw(spark, source_dir, "conditions"))


def report_medication_adherence(spark: SparkSession, source_dir: str) -> DataFrame:
    return medication_adherence(read_raw(spark, source_dir, "medications"))


def report_survival(spark: SparkSession, source_dir: str) -> DataFrame:
    return survival_after_diagnosis(read_raw(spark, source_dir, "conditions"), read_raw(spark, source_dir, "patients"))


# -- expected-result SQL (DuckDB dialect) -----------------------------------------------------

PEAK_MEDICATIONS_SQL = """
WITH taken AS (
  SELECT DISTINCT PATIENT, CODE, START, STOP FROM medications
  WHERE PATIENT IS NOT NULL AND CODE IS NOT NULL AND START IS NOT NULL AND (STOP IS NULL OR STOP > START)
), counts AS (
  SELECT now.PATIENT, now.START, COUNT(DISTINCT other.CODE) AS n
  FROM (SELECT DISTINCT PATIENT, START FROM taken) AS now
  JOIN taken AS other ON other.PATIENT = now.PATIENT AND other.START <= now.START AND (other.STOP IS NULL OR other.STOP > now.START)
  GROUP BY ALL
)
SELECT PATIENT AS patient_id, MAX(n) AS peak_count, ARG_MAX(START, (n, -epoch_us(START))) AS peak_from FROM counts GROUP BY PATIENT
"""

PAYER_HISTORY_SQL = """
WITH visits AS (
  SELECT PATIENT, PAYER, START, ROW_NUMBER() OVER w AS place,
         ROW_NUMBER() OVER w = 1 OR LAG(PAYER) OVER w IS DISTINCT FROM PAYER AS new
  FROM encounters WHERE Id IS NOT NULL AND PATIENT IS NOT NULL AND START IS NOT NULL
  WINDOW w AS (PARTITION BY PATIENT ORDER BY START, PAYER NULLS LAST)
), numbered AS (
  SELECT *, SUM(CAST(new AS INT)) OVER (PARTITION BY PATIENT ORDER BY place) AS period_no FROM visits
), periods AS (
  SELECT PATIENT, period_no, ANY_VALUE(PAYER) AS PAYER, MIN(START) AS valid_from, COUNT(*) AS encounter_count FROM numbered GROUP BY PATIENT, period_no
)
SELECT PATIENT AS patient_id, CAST(period_no AS INT) AS period_no, PAYER AS payer_id, valid_from,
       LEAD(valid_from) OVER (PARTITION BY PATIENT ORDER BY period_no) AS valid_to, encounter_count
FROM periods
"""

CONDITION_PAIRS_SQL = """
WITH held AS (SELECT DISTINCT PATIENT, CODE FROM conditions WHERE PATIENT IS NOT NULL AND CODE IS NOT NULL),
     sizes AS (SELECT CODE, COUNT(*) AS n FROM held GROUP BY CODE),
     pairs AS (
       SELECT a.CODE AS code_a, b.CODE AS code_b, COUNT(*) AS both_codes
       FROM held AS a JOIN held AS b ON a.PATIENT = b.PATIENT AND a.CODE < b.CODE GROUP BY ALL
     )
SELECT code_a, code_b, a.n AS patients_a, b.n AS patients_b, both_codes AS patients_both,
       both_codes * (SELECT COUNT(DISTINCT PATIENT) FROM conditions) / (a.n * b.n) AS lift
FROM pairs JOIN sizes AS a ON a.CODE = code_a JOIN sizes AS b ON b.CODE = code_b
"""

# Every covered day as a row of its own.
MEDICATION_ADHERENCE_SQL = f"""
WITH spans AS (
  SELECT PATIENT, CODE, CAST(timezone('UTC', START) AS DATE) AS a,
         LEAST(COALESCE(CAST(timezone('UTC', STOP) AS DATE), DATE '{END_OF_STUDY}'), DATE '{END_OF_STUDY}') AS b
  FROM medications WHERE PATIENT IS NOT NULL AND CODE IS NOT NULL AND START IS NOT NULL
), days AS (
  SELECT DISTINCT PATIENT, CODE, a + CAST(UNNEST(range(0, b - a)) AS INT) AS day FROM spans WHERE b > a
), gaps AS (
  SELECT *, day - LAG(day) OVER (PARTITION BY PATIENT, CODE ORDER BY day) - 1 AS gap FROM days
)
SELECT PATIENT AS patient_id, CODE AS code, MIN(day) AS first_day, MAX(day) AS last_day, CAST(COUNT(*) AS INT) AS covered_days,
       CAST(COALESCE(MAX(gap), 0) AS INT) AS longest_gap, COUNT(*) / (MAX(day) - MIN(day) + 1) AS adherence
FROM gaps GROUP BY PATIENT, CODE
"""

SURVIVAL_SQL = f"""
WITH followed AS (
  SELECT c.CODE AS code, d - c.first AS day_of_death, COALESCE(d, DATE '{END_OF_STUDY}') - c.first AS days
  FROM (SELECT CODE, PATIENT, MIN(START) AS first FROM conditions GROUP BY ALL) AS c
  JOIN (SELECT Id, MIN(DEATHDATE) AS death, CASE WHEN MIN(DEATHDATE) <= DATE '{END_OF_STUDY}' THEN MIN(DEATHDATE) END AS d FROM patients GROUP BY Id) AS p
    ON p.Id = c.PATIENT
  WHERE c.first <= DATE '{END_OF_STUDY}' AND (death IS NULL OR death >= c.first)
), steps AS (
  SELECT code, day_of_death AS days, COUNT(*) AS deaths,
         (SELECT COUNT(*) FROM followed AS f WHERE f.code = followed.code AND f.days >= followed.day_of_death) AS at_risk
  FROM followed WHERE day_of_death IS NOT NULL GROUP BY ALL
)
SELECT code, CAST(days AS INT) AS days, at_risk, deaths,
       (SELECT PRODUCT(1 - s.deaths / s.at_risk) FROM steps AS s WHERE s.code = steps.code AND s.days <= steps.days) AS survival
FROM steps
"""
