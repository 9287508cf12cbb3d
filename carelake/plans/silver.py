"""Silver layer: typed, renamed rows of patients, claims and encounters.

Each cleaning is a filter on required raw columns followed by one projection.
Nothing is deduplicated: repeated rows and corrected resends stay, one output
row each. Casts are safe, so a value that does not convert becomes NULL
instead of failing the job. Every row of one run carries the same
``ingested_at``. Catalyst pushes the required-column filters into the scan and
reads only the projected columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.columns import col_ci
from carelake.functions.predicates import in_set
from carelake.functions.scalar import Clock
from carelake.operators.relational import Field, filter_required, project_rename
from carelake.sources.catalog import Lakehouse
from carelake.sources.raw import read_raw

# Gender codes a cleaned patient must carry, compared exactly.
VALID_GENDERS = ("M", "F", "O", "U")

PATIENT_FIELDS = (
    Field("Id", "patient_id"),
    Field("FIRST", "first_name"),
    Field("LAST", "last_name"),
    Field("GENDER", "gender"),
    Field("BIRTHDATE", "birth_date", "date"),
    Field("RACE", "race"),
    Field("ETHNICITY", "ethnicity"),
)

CLAIM_FIELDS = (
    Field("Id", "claim_id"),
    Field("PATIENTID", "patient_id"),
    Field("PROVIDERID", "provider_id"),
    Field("APPOINTMENTID", "appointment_id"),
    Field("PRIMARYPATIENTINSURANCEID", "primary_insurance_id"),
    Field("SECONDARYPATIENTINSURANCEID", "secondary_insurance_id"),
    Field("DEPARTMENTID", "department_id", "int"),
    Field("PATIENTDEPARTMENTID", "patient_department_id", "int"),
    *(Field(f"DIAGNOSIS{i}", f"diagnosis{i}", "bigint") for i in range(1, 9)),
    Field("REFERRINGPROVIDERID", "referring_provider_id"),
    Field("SUPERVISINGPROVIDERID", "supervising_provider_id"),
    Field("CURRENTILLNESSDATE", "current_illness_date", "timestamp"),
    Field("SERVICEDATE", "service_date", "timestamp"),
    Field("LASTBILLEDDATE1", "last_billed_date_1", "timestamp"),
    Field("LASTBILLEDDATE2", "last_billed_date_2", "timestamp"),
    Field("LASTBILLEDDATEP", "last_billed_date_p", "timestamp"),
    Field("STATUS1", "status1"),
    Field("STATUS2", "status2"),
    Field("STATUSP", "statusp"),
    Field("OUTSTANDING1", "outstanding1", "double"),
    Field("OUTSTANDING2", "outstanding2", "double"),
    Field("OUTSTANDINGP", "outstandingp", "double"),
    Field("HEALTHCARECLAIMTYPEID1", "healthcare_claim_type_id_1", "int"),
    Field("HEALTHCARECLAIMTYPEID2", "healthcare_claim_type_id_2", "int"),
    Field("CODE", "code", "bigint"),
)

ENCOUNTER_FIELDS = (
    Field("Id", "encounter_id"),
    Field("PATIENT", "patient_id"),
    Field("ORGANIZATION", "organization_id"),
    Field("PROVIDER", "provider_id"),
    Field("PAYER", "payer_id"),
    Field("ENCOUNTERCLASS", "encounter_class"),
    Field("CODE", "encounter_code", "bigint"),
    Field("DESCRIPTION", "description"),
    Field("START", "start_time", "timestamp"),
    Field("STOP", "stop_time", "timestamp"),
    Field("BASE_ENCOUNTER_COST", "base_encounter_cost", "double"),
    Field("TOTAL_CLAIM_COST", "total_claim_cost", "double"),
    Field("PAYER_COVERAGE", "payer_coverage", "double"),
    Field("REASONCODE", "reason_code", "bigint"),
    Field("REASONDESCRIPTION", "reason_description"),
)

# Table names and comments of the published silver tables.
SILVER_TABLES = {
    "patients": ("patients_silver", "Cleaned patients - Silver layer"),
    "claims": ("claims_silver", "Cleaned claims - Silver layer"),
    "encounters": ("encounters_silver", "Cleaned encounters - Silver layer"),
}


def _stamp(clock: Clock | None) -> Column:
    return (clock.now_col() if clock else F.current_timestamp()).alias("ingested_at")


def _with_stamp(df: DataFrame, clock: Clock | None) -> DataFrame:
    return df.select("*", _stamp(clock))


def silver_patients(patients: DataFrame, clock: Clock | None = None) -> DataFrame:
    """Patients with an Id and a gender of exactly M, F, O or U, renamed and typed."""
    kept = filter_required(patients, ["Id"]).where(in_set(col_ci(patients, "GENDER"), VALID_GENDERS))
    return _with_stamp(project_rename(kept, PATIENT_FIELDS), clock)


def silver_claims(claims: DataFrame, clock: Clock | None = None) -> DataFrame:
    """Claims with Id, PATIENTID and SERVICEDATE, in 33 typed columns; ``code`` is NULL without CODE."""
    kept = filter_required(claims, ["Id", "PATIENTID", "SERVICEDATE"])
    return _with_stamp(project_rename(kept, CLAIM_FIELDS, missing_as_null=["CODE"]), clock)


def silver_encounters(encounters: DataFrame, clock: Clock | None = None) -> DataFrame:
    """Encounters with Id, PATIENT and START, in 16 typed columns.

    Negative costs, open or reversed intervals and future times stay in.
    """
    kept = filter_required(encounters, ["Id", "PATIENT", "START"])
    return _with_stamp(project_rename(kept, ENCOUNTER_FIELDS), clock)


SILVER_BUILDERS = {
    "patients": silver_patients,
    "claims": silver_claims,
    "encounters": silver_encounters,
}


def publish_silver(lake: Lakehouse, raw: DataFrame, entity: str, clock: Clock | None = None) -> DataFrame:
    """Clean one raw entity and publish it in the silver layer with its comment and quality property."""
    table, comment = SILVER_TABLES[entity]
    return lake.publish(SILVER_BUILDERS[entity](raw, clock), "silver", table, comment=comment, quality="silver")


def _silver_job(entity: str):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        lake = Lakehouse.for_session(spark)
        return publish_silver(lake, read_raw(spark, source_dir, entity), entity, Clock.at())

    job.__name__ = f"build_silver_{entity}"
    job.__doc__ = f"Clean raw {entity} from ``source_dir`` and publish table silver.{SILVER_TABLES[entity][0]}."
    return job


build_silver_patients = _silver_job("patients")
build_silver_claims = _silver_job("claims")
build_silver_encounters = _silver_job("encounters")


# -- expected-result SQL (DuckDB dialect); ingested_at is the run's clock and is not compared --

SILVER_PATIENTS_SQL = """
SELECT Id AS patient_id, FIRST AS first_name, LAST AS last_name, GENDER AS gender, BIRTHDATE AS birth_date,
       RACE AS race, ETHNICITY AS ethnicity, current_timestamp AS ingested_at
FROM patients WHERE Id IS NOT NULL AND GENDER IN ('M', 'F', 'O', 'U')
"""

SILVER_CLAIMS_SQL = """
SELECT Id AS claim_id, PATIENTID AS patient_id, PROVIDERID AS provider_id, APPOINTMENTID AS appointment_id,
       PRIMARYPATIENTINSURANCEID AS primary_insurance_id, SECONDARYPATIENTINSURANCEID AS secondary_insurance_id,
       DEPARTMENTID AS department_id, PATIENTDEPARTMENTID AS patient_department_id,
       DIAGNOSIS1 AS diagnosis1, DIAGNOSIS2 AS diagnosis2, DIAGNOSIS3 AS diagnosis3, DIAGNOSIS4 AS diagnosis4,
       DIAGNOSIS5 AS diagnosis5, DIAGNOSIS6 AS diagnosis6, DIAGNOSIS7 AS diagnosis7, DIAGNOSIS8 AS diagnosis8,
       REFERRINGPROVIDERID AS referring_provider_id, SUPERVISINGPROVIDERID AS supervising_provider_id,
       CURRENTILLNESSDATE AS current_illness_date, SERVICEDATE AS service_date,
       LASTBILLEDDATE1 AS last_billed_date_1, LASTBILLEDDATE2 AS last_billed_date_2, LASTBILLEDDATEP AS last_billed_date_p,
       STATUS1 AS status1, STATUS2 AS status2, STATUSP AS statusp,
       OUTSTANDING1 AS outstanding1, OUTSTANDING2 AS outstanding2, OUTSTANDINGP AS outstandingp,
       HEALTHCARECLAIMTYPEID1 AS healthcare_claim_type_id_1, HEALTHCARECLAIMTYPEID2 AS healthcare_claim_type_id_2,
       CAST(NULL AS BIGINT) AS code, current_timestamp AS ingested_at
FROM claims WHERE Id IS NOT NULL AND PATIENTID IS NOT NULL AND SERVICEDATE IS NOT NULL
"""

SILVER_ENCOUNTERS_SQL = """
SELECT Id AS encounter_id, PATIENT AS patient_id, ORGANIZATION AS organization_id, PROVIDER AS provider_id,
       PAYER AS payer_id, ENCOUNTERCLASS AS encounter_class, TRY_CAST(trim(CODE) AS BIGINT) AS encounter_code,
       DESCRIPTION AS description, START AS start_time, STOP AS stop_time,
       BASE_ENCOUNTER_COST AS base_encounter_cost, TOTAL_CLAIM_COST AS total_claim_cost,
       PAYER_COVERAGE AS payer_coverage, REASONCODE AS reason_code, REASONDESCRIPTION AS reason_description,
       current_timestamp AS ingested_at
FROM encounters WHERE Id IS NOT NULL AND PATIENT IS NOT NULL AND START IS NOT NULL
"""
