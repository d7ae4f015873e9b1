"""Declared schemas, code tables and model settings of the cohort domain.

All health-specific constants live here so that the operators stay general.
Readers always pass these schemas, so no job infers types from the data.
"""

from __future__ import annotations

from pyspark.sql import types as T

# --- raw collections ---------------------------------------------------------

SLEEP_SURVEY = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("bmi_category", T.StringType()),
        T.StructField("blood_pressure", T.StringType()),
        T.StructField("daily_steps", T.IntegerType()),
        T.StructField("gender", T.StringType()),
        T.StructField("heart_rate", T.IntegerType()),
        T.StructField("occupation", T.StringType()),
        T.StructField("person_id", T.LongType()),
        T.StructField("physical_activity_level", T.IntegerType()),
        T.StructField("quality_of_sleep", T.IntegerType()),
        T.StructField("sleep_disorder", T.StringType()),
        T.StructField("sleep_duration", T.DoubleType()),
        T.StructField("stress_level", T.IntegerType()),
    ]
)

# Field names of the exported sleep collection, in table order, and the
# table column each one becomes.
SLEEP_SOURCE_FIELDS = {
    "_id": "id",
    "Age": "age",
    "BMI Category": "bmi_category",
    "Blood Pressure": "blood_pressure",
    "Daily Steps": "daily_steps",
    "Gender": "gender",
    "Heart Rate": "heart_rate",
    "Occupation": "occupation",
    "Person ID": "person_id",
    "Physical Activity Level": "physical_activity_level",
    "Quality of Sleep": "quality_of_sleep",
    "Sleep Disorder": "sleep_disorder",
    "Sleep Duration": "sleep_duration",
    "Stress Level": "stress_level",
}

HEART_EXAM = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("caa", T.IntegerType()),
        T.StructField("chol", T.IntegerType()),
        T.StructField("cp", T.IntegerType()),
        T.StructField("exng", T.IntegerType()),
        T.StructField("fbs", T.IntegerType()),
        T.StructField("oldpeak", T.DoubleType()),
        T.StructField("output", T.IntegerType()),
        T.StructField("restecg", T.IntegerType()),
        T.StructField("sex", T.IntegerType()),
        T.StructField("slp", T.IntegerType()),
        T.StructField("thalachh", T.IntegerType()),
        T.StructField("thall", T.IntegerType()),
        T.StructField("trtbps", T.IntegerType()),
    ]
)

# The exported heart collection names its fields as the table does, but for the key.
HEART_SOURCE_FIELDS = {"_id" if f.name == "id" else f.name: f.name for f in HEART_EXAM.fields}

SCORE_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("client_id", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("age", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("exercise", T.StringType()),
        T.StructField("quality", T.StringType()),
        T.StructField("duration", T.StringType()),
        T.StructField("stress", T.StringType()),
    ]
)

PREDICTION_LOG = T.StructType(
    [
        T.StructField("log_id", T.LongType()),
        T.StructField("request_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("scored_at", T.TimestampType()),
        T.StructField("bp_prediction", T.DoubleType()),
        T.StructField("bmi_prediction", T.DoubleType()),
        T.StructField("bp_label", T.IntegerType()),
        T.StructField("bmi_label", T.DoubleType()),
    ]
)

MODEL_PARAMS = T.StructType(
    [
        T.StructField("max_iter", T.IntegerType()),
        T.StructField("max_depth", T.IntegerType()),
        T.StructField("max_bins", T.IntegerType()),
        T.StructField("step_size", T.DoubleType()),
        T.StructField("subsampling_rate", T.DoubleType()),
        T.StructField("reg_param", T.DoubleType()),
        T.StructField("seed", T.LongType()),
    ]
)

MODEL_RUNS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("algorithm", T.StringType()),
        T.StructField("trained_at", T.TimestampType()),
        T.StructField("label_columns", T.ArrayType(T.StringType())),
        T.StructField("feature_columns", T.ArrayType(T.StringType())),
        T.StructField("params", MODEL_PARAMS),
        T.StructField("notes", T.StringType()),
    ]
)

TABLE_SCHEMAS = {
    "sleep_survey": SLEEP_SURVEY,
    "heart_exam": HEART_EXAM,
    "score_requests": SCORE_REQUESTS,
    "prediction_log": PREDICTION_LOG,
    "model_runs": MODEL_RUNS,
}

# --- the harmonized cohort table ------------------------------------------------

COHORT = T.StructType(
    [
        T.StructField("age", T.IntegerType()),
        T.StructField("bmi", T.DoubleType()),
        T.StructField("bp", T.IntegerType()),
        T.StructField("gender", T.IntegerType()),
        T.StructField("exercise", T.DoubleType()),
        T.StructField("quality", T.IntegerType()),
        T.StructField("duration", T.DoubleType()),
        T.StructField("stress", T.IntegerType()),
        T.StructField("id", T.StringType()),
    ]
)
COHORT_COLUMNS = tuple(f.name for f in COHORT.fields)

# The listing page types two columns differently from the cohort table.
COHORT_LISTING = T.StructType(
    [
        T.StructField("age", T.IntegerType()),
        T.StructField("bmi", T.IntegerType()),
        T.StructField("bp", T.IntegerType()),
        T.StructField("gender", T.DoubleType()),
        T.StructField("exercise", T.DoubleType()),
        T.StructField("quality", T.IntegerType()),
        T.StructField("duration", T.DoubleType()),
        T.StructField("stress", T.IntegerType()),
        T.StructField("id", T.StringType()),
    ]
)

# Model inputs, in the order the feature vector packs them.
FEATURES = ("age", "gender", "exercise", "quality", "duration", "stress")
# Traits correlated with BMI class, in report order.
TRAITS = ("age", "bp", "gender", "exercise", "quality", "duration", "stress")
# Traits correlated with systolic pressure, in report order.
PRESSURE_TRAITS = ("age", "bmi", "gender", "exercise", "quality", "duration", "stress")
# Numeric cohort columns, in table order.
NUMERIC_COLUMNS = ("age", "bmi", "bp", "gender", "exercise", "quality", "duration", "stress")
TARGETS = ("bmi", "bp")

SOURCE_SLEEP = "sleep"
SOURCE_HEART = "heart"

# --- code tables -------------------------------------------------------------------

# Survey BMI category text -> class code; exact, case-sensitive matches.
BMI_CATEGORY_CODES = {"Obese": 0, "Normal": 1, "Normal Weight": 1, "Overweight": 2}
# Survey gender text -> code; exact matches.
GENDER_CODES = {"Male": 0, "Female": 1}
# Code for any category or gender text not in the tables above, NULL included.
UNKNOWN_CODE = -1
# Cholesterol bands (mg/dl), right-closed: <= 242 -> 0, (242, 418] -> 1, else 2.
CHOLESTEROL_BAND_LIMITS = (242, 418)
# Activity level given to heart records whose exercise-angina flag is 0.
NO_ANGINA_ACTIVITY = 30.0
# Default heart sex -> survey gender recode: 1 (male) -> 0, 0 (female) -> 1.
HEART_SEX_TO_GENDER = {1: 0, 0: 1}

# --- predictions -----------------------------------------------------------------------

BMI_CLASSES = (0.0, 1.0, 2.0)
# A prediction strictly closer than this to a class code snaps onto it.
SNAP_TOLERANCE = 0.1

# --- prediction requests ------------------------------------------------------------------

REQUEST_FIELDS = ("age", "gender", "exercise", "quality", "duration", "stress")
REQUEST_INTEGER_FIELDS = ("age", "gender", "quality")
# Form value that marks a field the form did not send.
MISSING_FIELD_MARKER = "Anonymous"

# --- model settings ------------------------------------------------------------------------

LOGISTIC_PARAMS = {
    "maxIter": 100,
    "regParam": 0.0,
    "elasticNetParam": 0.0,
    "tol": 1e-6,
    "fitIntercept": True,
    "standardization": True,
}

GBT_PARAMS = {
    "maxIter": 30,
    "maxDepth": 5,
    "maxBins": 32,
    "stepSize": 0.1,
    "lossType": "squared",
    "impurity": "variance",
    "subsamplingRate": 1.0,
    "featureSubsetStrategy": "all",
    "minInstancesPerNode": 1,
    "minInfoGain": 0.0,
    "seed": -131597770,
}
