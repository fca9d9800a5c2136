"""Runnable jobs: each takes a session and the folder holding the tables, returns a DataFrame.

The folder holds one Parquet table per name (``patient.parquet``, ``diagnosis.parquet``,
``hospital.parquet``, ``diagnosis_changes.parquet``).  Every job reads its tables through
the declared schemas of ``comorbid.sources.tables`` and then calls the library operator
that does the work, so the job functions stay thin and the operators stay testable on
DataFrames built in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from comorbid.operators import analytics as A
from comorbid.operators import approx as X
from comorbid.operators import changes as C
from comorbid.operators import cohort, history
from comorbid.operators import models as M
from comorbid.operators import onset as O
from comorbid.operators import profile as P
from comorbid.operators import quality as Q
from comorbid.operators import similar, suggest, survival
from comorbid.plans import store as S
from comorbid.session import run_dir
from comorbid.sources import tables as T
from comorbid.streaming import feed as F
from comorbid.streaming import revisions


def _patient(spark: SparkSession, tables_dir: str, *extra: str) -> DataFrame:
    return T.load(spark, tables_dir, "patient", (*T.PATIENT_ID_COLUMNS, *extra))


def _diagnosis(spark: SparkSession, tables_dir: str, *extra: str) -> DataFrame:
    cols = ("diagnosisid", "patientunitstayid", "icd9code", *extra)
    return T.load(spark, tables_dir, "diagnosis", cols)


def _diagnosis_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.load(spark, tables_dir, "diagnosis")


# ---- scans --------------------------------------------------------------------------------

def scan_patient(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.scan_patient(spark, T.table_path(tables_dir, "patient"))


def scan_diagnosis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.scan_diagnosis(spark, T.table_path(tables_dir, "diagnosis"))


# ---- the comorbidity build and its steps --------------------------------------------------

def comorbidity_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.comorbidity_profile(_patient(spark, tables_dir), _diagnosis(spark, tables_dir))


def comorbidity_profile_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.comorbidity_profile(_patient(spark, tables_dir), _diagnosis(spark, tables_dir),
                                 mode="full")


def drop_blank_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.drop_blank_codes(_diagnosis_all(spark, tables_dir))


def normalize_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.normalize_codes(_diagnosis(spark, tables_dir))


def normalize_codes_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.normalize_codes(_diagnosis(spark, tables_dir), mode="full")


def link_diagnoses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.link_diagnoses(_patient(spark, tables_dir), _diagnosis(spark, tables_dir))


def flag_diagnoses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.flag_diagnoses(_patient(spark, tables_dir), _diagnosis(spark, tables_dir))


def flag_diagnoses_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.flag_diagnoses(_patient(spark, tables_dir), _diagnosis(spark, tables_dir),
                            mode="full")


def rollup_stay_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.rollup_stay_flags(_patient(spark, tables_dir), _diagnosis(spark, tables_dir))


def stay_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.stay_indicators(_patient(spark, tables_dir), _diagnosis(spark, tables_dir))


def attach_to_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.attach_to_patients(_patient(spark, tables_dir), _diagnosis(spark, tables_dir))


def profile_per_hospital_stay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.profile_per_hospital_stay(_patient(spark, tables_dir), _diagnosis(spark, tables_dir))


def unit_stay_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.unit_stay_indicators(_patient(spark, tables_dir), _diagnosis(spark, tables_dir))


def chf_stays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.chf_stays(_patient(spark, tables_dir), _diagnosis(spark, tables_dir))


# ---- analyses of the per-stay profile -----------------------------------------------------

def _per_stay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.profile_per_hospital_stay(_patient(spark, tables_dir), _diagnosis(spark, tables_dir))


def _patient_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.load(spark, tables_dir, "patient")


def _hospital(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.load(spark, tables_dir, "hospital")


def comorbidity_prevalence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.comorbidity_prevalence(_per_stay(spark, tables_dir))


def prevalence_by_hospital(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.prevalence_by_hospital(_patient_all(spark, tables_dir), _per_stay(spark, tables_dir))


def prevalence_rollup_region_hospital(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.prevalence_rollup_region_hospital(
        _patient_all(spark, tables_dir), _hospital(spark, tables_dir), _per_stay(spark, tables_dir))


def prevalence_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.prevalence_by_year(_patient_all(spark, tables_dir), _per_stay(spark, tables_dir))


def prevalence_by_age_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.prevalence_by_age_gender(_patient_all(spark, tables_dir), _per_stay(spark, tables_dir))


def comorbidity_count_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.comorbidity_count_distribution(_per_stay(spark, tables_dir))


def comorbidity_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.comorbidity_cooccurrence(_per_stay(spark, tables_dir))


def top_comorbidity_combinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.top_comorbidity_combinations(_per_stay(spark, tables_dir))


def mortality_by_comorbidity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.mortality_by_comorbidity(_patient_all(spark, tables_dir), _per_stay(spark, tables_dir))


def mortality_by_comorbidity_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.mortality_by_comorbidity_count(_patient_all(spark, tables_dir),
                                            _per_stay(spark, tables_dir))


def person_comorbidity_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.person_comorbidity_history(_patient(spark, tables_dir), _per_stay(spark, tables_dir))


def persons_with_changed_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.persons_with_changed_profile(_patient(spark, tables_dir), _per_stay(spark, tables_dir))


def unit_type_comorbidity_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    patient = _patient_all(spark, tables_dir)
    masks = P.stay_masks(patient, _diagnosis(spark, tables_dir), flagged_only=True)
    return A.unit_type_comorbidity_mix(patient, masks)


def hospital_rank_by_indicator(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.hospital_rank_by_indicator(prevalence_by_hospital(spark, tables_dir))


def first_diagnosis_offset(spark: SparkSession, tables_dir: str) -> DataFrame:
    patient = _patient(spark, tables_dir)
    diagnosis = _diagnosis(spark, tables_dir, "diagnosisoffset")
    return O.first_diagnosis_offset(patient, diagnosis, P.profile_per_hospital_stay(patient, diagnosis))


def comorbidity_onset_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    patient = _patient(spark, tables_dir, "hospitaladmitoffset")
    diagnosis = _diagnosis(spark, tables_dir, "diagnosisoffset")
    return O.comorbidity_onset_sequences(patient, diagnosis, P.profile_per_hospital_stay(patient, diagnosis))


def weighted_comorbidity_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.weighted_comorbidity_score(_per_stay(spark, tables_dir))


def late_onset_comorbidities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.late_onset_comorbidities(first_diagnosis_offset(spark, tables_dir))


def char5_vs_full_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    patient, diagnosis = _patient(spark, tables_dir), _diagnosis(spark, tables_dir)
    return O.profile_diff(P.profile_per_hospital_stay(patient, diagnosis, "char5"),
                          P.profile_per_hospital_stay(patient, diagnosis, "full"),
                          "char5", "full")


# ---- input checks and code reports --------------------------------------------------------

def validate_clinical_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.validate_clinical_inputs(_patient_all(spark, tables_dir), _diagnosis_all(spark, tables_dir))


def code_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.code_quality_report(_diagnosis(spark, tables_dir))


def orphan_diagnoses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.orphan_diagnoses(_patient(spark, tables_dir), _diagnosis_all(spark, tables_dir))


def stays_without_diagnoses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.stays_without_diagnoses(_patient(spark, tables_dir), _diagnosis(spark, tables_dir))


def duplicate_diagnoses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.duplicate_diagnoses(T.load(spark, tables_dir, "diagnosis", ["diagnosisid"]))


def dedup_diagnoses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.dedup_diagnoses(_diagnosis_all(spark, tables_dir))


def null_hospital_stay_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.null_hospital_stay_patients(_patient(spark, tables_dir), _diagnosis(spark, tables_dir))


def multi_unit_stays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.multi_unit_stays(_patient(spark, tables_dir))


def code_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.code_frequency(_patient(spark, tables_dir), _diagnosis(spark, tables_dir))


def unmatched_codes_top(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.unmatched_codes_top(_patient(spark, tables_dir), _diagnosis(spark, tables_dir))


def rule_flag_yield(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.rule_flag_yield(_patient(spark, tables_dir), _diagnosis(spark, tables_dir))


def rule_arm_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.rule_arm_hits(_patient(spark, tables_dir), _diagnosis(spark, tables_dir))


def classify_distinct_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.classify_distinct_codes(_diagnosis(spark, tables_dir))


def priority_mix_by_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.priority_mix_by_flag(_patient(spark, tables_dir),
                                  _diagnosis(spark, tables_dir, "diagnosispriority"))


def discharge_active_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.discharge_active_share(_patient(spark, tables_dir),
                                    _diagnosis(spark, tables_dir, "activeupondischarge"))


def flag_by_diagnosis_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.flag_by_diagnosis_category(_patient(spark, tables_dir),
                                        _diagnosis(spark, tables_dir, "diagnosisstring"))


def hospital_profile_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    patient = _patient(spark, tables_dir, "hospitalid")
    diagnosis = _diagnosis(spark, tables_dir)
    masks = P.stay_masks(patient, diagnosis, flagged_only=True)
    return Q.hospital_profile_coverage(patient, diagnosis, _hospital(spark, tables_dir), masks)


def suggest_missing_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return suggest.suggest_missing_codes(_diagnosis_all(spark, tables_dir))


# ---- approximate and sampled summaries ----------------------------------------------------

def approx_distinct_codes_by_hospital(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.approx_distinct_codes_by_hospital(_patient(spark, tables_dir, "hospitalid"),
                                               _diagnosis(spark, tables_dir))


def approx_top_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.approx_top_codes(_patient(spark, tables_dir), _diagnosis(spark, tables_dir))


def approx_comorbidity_count_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.approx_comorbidity_count_quantiles(_patient(spark, tables_dir, "hospitalid"),
                                                _per_stay(spark, tables_dir))


def approx_persons_by_indicator(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.approx_persons_by_indicator(_patient(spark, tables_dir), _per_stay(spark, tables_dir))


def study_feasibility_counts(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Writes the summaries per hospital to ``folder``, or a new one, and answers from them."""
    target = folder or run_dir(spark, "person_sketches")
    X.person_sketches(_patient(spark, tables_dir, "hospitalid"), _per_stay(spark, tables_dir)).write.parquet(target)
    return X.study_feasibility_counts(spark.read.parquet(target), _hospital(spark, tables_dir))


def sampled_prevalence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.sampled_prevalence(_patient(spark, tables_dir), _diagnosis(spark, tables_dir))


def approx_arrival_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.approx_arrival_lag_quantiles(C.valid_changes(_changes(spark, tables_dir)))


# ---- models -------------------------------------------------------------------------------

def mortality_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.mortality_model(_patient_all(spark, tables_dir), _per_stay(spark, tables_dir))


def mortality_risk_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.mortality_risk_scores(_patient_all(spark, tables_dir), _per_stay(spark, tables_dir))


def mortality_model_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.mortality_model_auc(_patient_all(spark, tables_dir), _per_stay(spark, tables_dir))


def length_of_stay_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.length_of_stay_model(_patient_all(spark, tables_dir), _per_stay(spark, tables_dir))


def frequent_comorbidity_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.frequent_comorbidity_sets(_per_stay(spark, tables_dir))


def comorbidity_association_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.comorbidity_association_rules(_per_stay(spark, tables_dir))


def comorbidity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.comorbidity_clusters(_per_stay(spark, tables_dir))


def code_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.code_embeddings(_patient(spark, tables_dir), _diagnosis(spark, tables_dir))


def match_deaths_to_survivors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohort.match_deaths_to_survivors(_patient_all(spark, tables_dir), _per_stay(spark, tables_dir))


def survival_by_comorbidity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return survival.survival_by_comorbidity(_patient_all(spark, tables_dir), _per_stay(spark, tables_dir))


def similar_stay_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return similar.similar_stay_outcomes(_patient_all(spark, tables_dir), _diagnosis(spark, tables_dir))


def hospital_mortality_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.hospital_mortality_ratio(_patient_all(spark, tables_dir), _per_stay(spark, tables_dir))


# ---- the change feed ----------------------------------------------------------------------

def _changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.load(spark, tables_dir, "diagnosis_changes")


def _inputs(tables_dir: str) -> list[str]:
    return [T.table_path(tables_dir, t) for t in T.SCHEMAS]


def ingest_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid changes; unusable ones are written to a quarantine table in the run folder."""
    changes = _changes(spark, tables_dir)
    C.quarantined_changes(changes).write.parquet(f"{run_dir(spark, 'change_quarantine')}")
    return C.valid_changes(changes)


def apply_diagnosis_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    target = run_dir(spark, "merged_diagnosis")
    return S.store_diagnosis_changes(_diagnosis_all(spark, tables_dir), _changes(spark, tables_dir),
                                     target, _inputs(tables_dir))


def late_change_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    late = C.late_changes(C.valid_changes(_changes(spark, tables_dir)))
    return S.store_late_changes(late, run_dir(spark, "late_changes"))


def change_arrival_lag_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.change_arrival_lag_daily(C.valid_changes(_changes(spark, tables_dir)))


def profile_changes_from_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    patient, diagnosis = _patient(spark, tables_dir), _diagnosis_all(spark, tables_dir)
    merged = C.apply_diagnosis_changes(diagnosis, _changes(spark, tables_dir))
    return O.profile_diff(P.profile_per_hospital_stay(patient, diagnosis),
                          P.profile_per_hospital_stay(patient, merged), "before", "after")


def diagnosis_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.diagnosis_version_history(_diagnosis_all(spark, tables_dir), _changes(spark, tables_dir))


def comorbidity_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.comorbidity_periods(_patient(spark, tables_dir), _diagnosis_all(spark, tables_dir), _changes(spark, tables_dir))


# ---- stored profiles ----------------------------------------------------------------------

def materialize_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.materialize_profile(_patient(spark, tables_dir), _diagnosis(spark, tables_dir),
                                 run_dir(spark, "profile_snapshot"), _inputs(tables_dir))


def rebuild_profile(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    target = target or run_dir(spark, "profile")
    return S.rebuild_profile(_patient(spark, tables_dir), _diagnosis(spark, tables_dir),
                             target, _inputs(tables_dir))


def incremental_profile_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = run_dir(spark, "profile_refresh")
    patient, diagnosis = _patient(spark, tables_dir), _diagnosis_all(spark, tables_dir)
    S.rebuild_profile(patient, diagnosis, f"{root}/profile", _inputs(tables_dir))
    return S.incremental_profile_refresh(patient, diagnosis, _changes(spark, tables_dir),
                                         f"{root}/profile", f"{root}/diagnosis", _inputs(tables_dir))


# ---- streaming ----------------------------------------------------------------------------

def _change_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed, whether the table is a folder of files or a single file."""
    return F.read_change_stream(spark, f"{tables_dir}/diagnosis_changes[.]parquet")


# Each streaming job keeps its tables and its progress below ``folder``.  Given the same folder
# again, it goes on where it stopped; without one it starts anew.

def stream_diagnosis_changes(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    root = folder or run_dir(spark, "stream_diagnosis")
    F.stream_diagnosis_changes(_change_stream(spark, tables_dir), _diagnosis_all(spark, tables_dir),
                               f"{root}/table", f"{root}/checkpoint").awaitTermination()
    return F.read_maintained_diagnosis(spark, f"{root}/table")


def stream_profile_updates(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    root = folder or run_dir(spark, "stream_profile")
    patient, diagnosis = _patient(spark, tables_dir), _diagnosis_all(spark, tables_dir)
    if not F.completed(spark, f"{root}/profile"):
        S.rebuild_profile(patient, diagnosis, f"{root}/profile", _inputs(tables_dir))
    F.stream_profile_updates(_change_stream(spark, tables_dir), patient, diagnosis,
                             f"{root}/table", f"{root}/profile", f"{root}/checkpoint").awaitTermination()
    return S.read_table_at(spark, f"{root}/profile", P.STAY)


def stream_hourly_change_counts(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    root = folder or run_dir(spark, "stream_hourly")
    F.stream_hourly_change_counts(_change_stream(spark, tables_dir), f"{root}/counts",
                                  f"{root}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{root}/counts")


def stream_watermarked_counts(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    root = folder or run_dir(spark, "stream_watermarked")
    F.stream_watermarked_counts(_change_stream(spark, tables_dir), f"{root}/counts",
                                f"{root}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{root}/counts").drop(S.VERSION)


def stream_first_onset(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    root = folder or run_dir(spark, "stream_onset")
    F.stream_first_onset(_change_stream(spark, tables_dir), _patient(spark, tables_dir),
                         f"{root}/onset", f"{root}/checkpoint").awaitTermination()
    return F.read_first_onsets(spark, f"{root}/onset")


def stream_edit_sessions(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    root = folder or run_dir(spark, "stream_sessions")
    revisions.stream_edit_sessions(_change_stream(spark, tables_dir), _diagnosis(spark, tables_dir),
                                   f"{root}/sessions", f"{root}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{root}/sessions")


def stream_withdrawn_comorbidities(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    root = folder or run_dir(spark, "stream_withdrawn")
    revisions.stream_withdrawn_comorbidities(_change_stream(spark, tables_dir), _patient(spark, tables_dir), _diagnosis_all(spark, tables_dir),
                                             f"{root}/history", f"{root}/checkpoint").awaitTermination()
    return revisions.read_withdrawn_comorbidities(spark, f"{root}/history")
