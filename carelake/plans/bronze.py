"""Bronze tables: their comments and quality rules.

The rule sets are data. The streaming ingest (``carelake.streaming.ingest``)
enforces them on every micro-batch, and the batch checks
(``carelake.plans.checks``) count them over whole tables. Fail rules abort an
ingest batch; warn rules are counted and the rows kept. Clock-dependent rules
compare with one ``as_of`` per run, in UTC.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import functions as F

from carelake.functions.columns import col_ci
from carelake.functions.predicates import in_set, non_negative, not_after, ordered_pair
from carelake.operators.quality import FAIL, WARN, Rule, required
from carelake.plans.silver import VALID_GENDERS


@dataclass(frozen=True)
class BronzeTable:
    source: str
    table: str
    comment: str
    rules: tuple[Rule, ...]

    @property
    def fail_rules(self) -> tuple[Rule, ...]:
        return tuple(r for r in self.rules if r.action == FAIL)

    @property
    def warn_rules(self) -> tuple[Rule, ...]:
        return tuple(r for r in self.rules if r.action == WARN)


def _non_negative(column: str):
    return lambda df, clock: non_negative(col_ci(df, column))


BRONZE = {
    "allergies": BronzeTable(
        "allergies",
        "allergies_bronze",
        "Raw allergies ingested from CSV files",
        (
            Rule("id_not_null", required("CODE"), FAIL),
            Rule("patient_not_null", required("PATIENT")),
            Rule("start_not_null", required("START")),
        ),
    ),
    "claims_transactions": BronzeTable(
        "claims_transactions",
        "claims_transactions_bronze",
        "Raw claims transactions ingested from CSV files",
        (
            Rule("id_not_null", required("Id"), FAIL),
            Rule("claim_id_not_null", required("CLAIMID"), FAIL),
        ),
    ),
    "claims": BronzeTable(
        "claims",
        "claims_bronze",
        "Raw claims ingested from CSV files",
        (
            Rule("id_not_null", required("Id"), FAIL),
            Rule("providerid_not_null", required("PROVIDERID"), FAIL),
            # A timestamp compared with today's date: any time after midnight today violates.
            Rule("current_illness_date", lambda df, clock: not_after(col_ci(df, "CURRENTILLNESSDATE"), clock.midnight_col())),
            Rule("patient_not_null", required("PATIENTID")),
            Rule("provider_not_null", required("PROVIDERID")),
            Rule("service_date_not_null", required("SERVICEDATE")),
        ),
    ),
    "conditions": BronzeTable(
        "conditions",
        "conditions_bronze",
        "Raw conditions ingested from CSV files",
        (
            Rule("code_not_null", required("CODE"), FAIL),
            Rule("patient_not_null", required("PATIENT")),
            Rule("start_not_null", required("START")),
        ),
    ),
    "encounters": BronzeTable(
        "encounters",
        "encounters_bronze",
        "Raw encounters ingested from CSV files",
        (
            Rule("id_not_null", required("Id"), FAIL),
            Rule("start_not_null", required("START")),
            Rule("valid_start", lambda df, clock: not_after(col_ci(df, "START"), clock.now_col())),
            Rule("valid_stop", lambda df, clock: not_after(col_ci(df, "STOP"), clock.now_col(), allow_null=True)),
            Rule("start_before_stop", lambda df, clock: ordered_pair(col_ci(df, "START"), col_ci(df, "STOP"))),
            Rule("non_negative_total_cost", _non_negative("TOTAL_CLAIM_COST")),
            Rule("non_negative_base_cost", _non_negative("BASE_ENCOUNTER_COST")),
            Rule("non_negative_coverage", _non_negative("PAYER_COVERAGE")),
        ),
    ),
    "imaging_studies": BronzeTable(
        "imaging_studies",
        "imaging_studies_bronze",
        "Raw imaging studies ingested from CSV files",
        (
            Rule("sop_code_not_null", required("SOP_CODE")),
            Rule("valid_patient", required("PATIENT")),
        ),
    ),
    "observations": BronzeTable(
        "observations",
        "observations_bronze",
        "Raw observations ingested from CSV files",
        (
            Rule("code_not_null", required("CODE"), FAIL),
            Rule("patient_not_null", required("PATIENT")),
            Rule("date_not_null", required("DATE")),
        ),
    ),
    "patients": BronzeTable(
        "patients",
        "patients_bronze",
        "Raw patients ingested from CSV files",
        (
            Rule("id_not_null", required("Id"), FAIL),
            Rule("birth_date_not_null", required("BIRTHDATE")),
            Rule("valid_birth_date", lambda df, clock: not_after(col_ci(df, "BIRTHDATE"), clock.today_col())),
            # Whole days since birth over 365, not rounded.
            Rule(
                "non_negative_age",
                lambda df, clock: (F.datediff(clock.today_col(), col_ci(df, "BIRTHDATE")) / F.lit(365)) >= 0,
            ),
            Rule("valid_gender", lambda df, clock: in_set(col_ci(df, "GENDER"), VALID_GENDERS)),
            Rule("no_future_death", lambda df, clock: not_after(col_ci(df, "DEATHDATE"), clock.today_col(), allow_null=True)),
        ),
    ),
}
