"""Clinical constants and defaults shared by every job.

Values here define results: survey cleaning codes and bounds, the US Fatty
Liver Index coefficients, request validation ranges, unit factors, message
texts and retrieval settings. Operators take them as parameters with these
values as defaults, so a study can swap a rule table without code changes.
"""

from __future__ import annotations

# Participant key shared by every survey module.
KEY = "seqn"

# Survey modules the feature job joins, in join order (demographics first).
FEATURE_MODULES = (
    "p_demo", "p_bmx", "p_biopro", "p_cbc", "p_hdl", "p_trigly", "p_glu", "p_alq", "p_paq",
)
# Modules holding the fatty liver index inputs.
LABEL_MODULES = ("p_demo", "p_bmx", "p_biopro", "p_glu")

# Refusal / don't-know codes nulled in the alcohol and activity answers.
MISSING_CODES = (7, 9, 77, 99, 777, 999, 7777, 9999)
# Columns the refusal codes and the zero snap apply to.
SENTINEL_COLUMNS = ("alq121", "alq130", "pad680")
# The survey files store a true zero as 5.397605e-79; magnitudes below this become 0.
SNAP_EPS = 1e-6

# Inclusive plausibility bounds; values outside become NULL, the row is kept.
DRINKS_RANGE = (0.0, 15.0)
SEDENTARY_RANGE = (0.0, 1440.0)
PLATELETS_RANGE = (50.0, 1000.0)
SEX_CODES = (1.0, 2.0)
ADULT_AGE = 18.0

# Alternative source columns, first present wins: (target, [(column, scale), ...]).
HDL_SOURCES = (("lbdhdd", 1.0), ("lbxhdd", 1.0))
ETHNICITY_SOURCES = (("ridreth3", 1.0), ("ridreth1", 1.0))
INSULIN_PMOL_SOURCES = (("lbdinsi", 1.0), ("lbxin", 6.0))

# US Fatty Liver Index (Ruhl and Everhart, 2015): logistic coefficients.
USFLI_COEFFICIENTS = {
    "non_hisp_black": -0.8073,
    "mexican_american": 0.3458,
    "age_years": 0.0093,
    "ln_ggt": 0.6151,
    "waist_cm": 0.0249,
    "ln_insulin": 1.1792,
    "ln_glucose": 0.8242,
}
USFLI_INTERCEPT = -14.7812
USFLI_CLIP = 50.0
USFLI_CUTOFF = 30.0
# Ethnicity codes flagged by the index (same in both coding schemes).
MEXICAN_AMERICAN_CODE = 1.0
NON_HISPANIC_BLACK_CODE = 4.0

# Model feature sets, in model input order.
CORE_FEATURES = (
    "age_years", "sex_code", "bmi", "waist_cm", "alt_u_l", "ast_u_l",
    "platelets_1000cells_ul", "hdl_mg_dl", "alcohol_drinks_per_day", "sedentary_min_per_day",
)
ENHANCED_FEATURES = CORE_FEATURES + ("fasting_glucose_mg_dl", "triglycerides_mg_dl")
FEATURE_SETS = {"core": CORE_FEATURES, "enhanced": ENHANCED_FEATURES}
LABEL = "masld_usfli_label"
SCORE = "usfli_score"

# Feature table column order.
FEATURE_COLUMNS = (
    "seqn", "age_years", "sex_code", "bmi", "waist_cm", "alt_u_l", "ast_u_l",
    "platelets_1000cells_ul", "triglycerides_mg_dl", "hdl_mg_dl", "fasting_glucose_mg_dl",
    "alcohol_drinks_per_day", "sedentary_min_per_day",
)
LABELLED_COLUMNS = FEATURE_COLUMNS + (SCORE, LABEL)
# Columns hashed into the dataset fingerprint, in order.
FINGERPRINT_COLUMNS = (
    "seqn", LABEL, "age_years", "sex_code", "bmi", "waist_cm", "alt_u_l", "ast_u_l",
    "platelets_1000cells_ul", "hdl_mg_dl", "alcohol_drinks_per_day", "sedentary_min_per_day",
    "fasting_glucose_mg_dl", "triglycerides_mg_dl",
)
FINGERPRINT_ROWS = 5000
FINGERPRINT_HEX = 12

# Splitting.
SEED = 42
HOLDOUT_FRACTION = 0.3
SPLITS = ("train", "val", "test")
IMPORTANCE_SAMPLE = 1000

# Boosted trees (packaged model) parameters.
BOOSTED_PARAMS = {
    "n_trees": 500, "max_depth": 4, "learning_rate": 0.05, "subsample": 0.8,
    "colsample": 0.8, "max_bins": 256, "seed": SEED,
}
# The refit on base features takes more trees, and needs so many features at least.
REFIT_PARAMS = {**BOOSTED_PARAMS, "n_trees": 800}
LEAST_BASE_INPUTS = 5
FOREST_TREES = 300
FOREST_MAX_DEPTH = 30
LOGISTIC_MAX_ITER = 1000
TOP_FEATURES = 12
BASELINE_THRESHOLD = 0.5

# Threshold tuning.
MIN_RECALL = 0.85
GRID_STEP = 0.01
GRID_POINTS = 101
NOTEBOOK_GRID_STEP = 0.002
NOTEBOOK_GRID_POINTS = 501
CALIBRATION_BINS = 10

# Risk band cutoffs: low below the first, medium below the second, else high.
LOW_LT = 0.33
MEDIUM_LT = 0.66

# Fibrosis risk is low below the first FIB-4 limit and high above the second.
FIB4_LIMITS = (1.3, 2.67)
GRAMS_PER_DRINK = 14.0

# Request fields: (dotted path, output column).
PATIENT_FIELDS = ("age_years", "sex", "bmi_kg_m2", "waist_cm")
LAB_FIELDS = (
    "alt_u_l", "ast_u_l", "platelets_10e3_per_uL", "hdl_mg_dl",
    "triglycerides_mg_dl", "fasting_glucose_mg_dl",
)
LIFESTYLE_FIELDS = ("alcohol_drinks_per_day", "sedentary_min_per_day")
META_FIELDS = ("fasting_state", "units_version", "model_preference")
REQUEST_SECTIONS = ("patient", "labs", "lifestyle")
# Required request fields in validation order.
REQUIRED_FIELDS = (
    "patient.age_years", "patient.sex", "patient.bmi_kg_m2", "patient.waist_cm",
    "labs.alt_u_l", "labs.ast_u_l", "labs.platelets_10e3_per_uL", "labs.hdl_mg_dl",
    "lifestyle.alcohol_drinks_per_day", "lifestyle.sedentary_min_per_day",
)
OPTIONAL_FIELDS = ("labs.triglycerides_mg_dl", "labs.fasting_glucose_mg_dl")
SEX_VALUES = ("male", "female", "other", "unknown")

# Inclusive request ranges in check order: (dotted path, min, max, allowed text).
REQUEST_RANGES = (
    ("patient.age_years", 18.0, 90.0, "18-90"),
    ("patient.bmi_kg_m2", 10.0, 80.0, "10-80"),
    ("patient.waist_cm", 40.0, 200.0, "40-200"),
    ("labs.alt_u_l", 1.0, 1000.0, "1-1000"),
    ("labs.ast_u_l", 1.0, 1000.0, "1-1000"),
    ("labs.platelets_10e3_per_uL", 50.0, 1000.0, "50-1000"),
    ("labs.hdl_mg_dl", 5.0, 200.0, "5-200"),
    ("lifestyle.alcohol_drinks_per_day", 0.0, 20.0, "0-20"),
    ("lifestyle.sedentary_min_per_day", 0.0, 1440.0, "0-1440"),
    ("labs.triglycerides_mg_dl", 10.0, 3000.0, "10-3000"),
    ("labs.fasting_glucose_mg_dl", 40.0, 600.0, "40-600"),
)

# Unit conversion to canonical units.
INCH_TO_CM = 2.54
HDL_MMOL_TO_MG = 38.67
GLUCOSE_MMOL_TO_MG = 18.0182
TRIGLYCERIDES_MMOL_TO_MG = 88.57
WARN_IMPERIAL_WAIST = "Converted waist_cm from inches to cm (units_version=imperial)."
WARN_SI_TEMPLATE = "Converted {field} from mmol/L to mg/dL (units_version=si)."
WARN_UNKNOWN_UNITS = "Unknown units_version; assuming canonical v1."

# Routing messages.
WARN_ENHANCED_NO_TRIGLYCERIDES = (
    "Enhanced requested but triglycerides missing; imputing triglycerides."
)
WARN_ENHANCED_NO_GLUCOSE = (
    "Enhanced requested but fasting_glucose missing; imputing fasting_glucose."
)
WARN_UNKNOWN_PREFERENCE = "Unknown model_preference; defaulting to auto."
WARN_CORE_FALLBACK = "Enhanced fields missing; falling back to core model."
WARN_SEX_IMPUTED = "Sex is other/unknown; imputing sex_code."

# Reject envelope.
REJECT_ERROR = "validation_error"
REJECT_MESSAGE = "One or more fields are missing or out of allowed range."

# Guideline retrieval.
CHUNK_MAX_CHARS = 1200
ALLOWED_SOURCES = ("AASLD",)
RETRIEVE_K = 4
RRF_K = 60
RETRIEVAL_WARNING = (
    "No AASLD guideline chunks available; returning recommendations without citations."
)
# Fixed next-step advice returned with every recommendation.
ADVICE_TEMPLATE = (
    "What to do next:\n"
    "- Order the same blood tests again in a few weeks before acting on one result.\n"
    "- Talk about weight, blood sugar, alcohol and exercise, and agree on one goal.\n"
    "- If the risk stays high, plan an elastography or another scarring test.\n"
    "\n"
    "When to refer:\n"
    "- Liver values that keep rising, signs of cirrhosis, or doubt about the cause.\n"
    "\n"
    "Please note: this estimate supports a clinician's decision and does not replace it."
)
TOP_K_FACTORS = 3
CITATIONS_IN_BRIEF = 3

# Report display names of model inputs.
DISPLAY_NAMES = {
    "age_years": "Age",
    "sex_code": "Sex",
    "bmi": "BMI",
    "waist_cm": "Waist",
    "alt_u_l": "ALT",
    "ast_u_l": "AST",
    "platelets_1000cells_ul": "Platelets",
    "hdl_mg_dl": "HDL",
    "alcohol_drinks_per_day": "Alcohol",
    "sedentary_min_per_day": "Sedentary",
    "fasting_glucose_mg_dl": "Fasting Glucose",
    "triglycerides_mg_dl": "Triglycerides",
}
MIN_BAR_PCT = 16.0

# Passages of each ranking that a fused ranking of documents looks at.
HYBRID_DEPTH = 20
