"""Fixed names and defaults shared by the jobs."""

# The five raw lifestyle features, in the order the network's first layer reads them.
RAW_FEATURES = (
    "calories_wk",
    "hrs_exercise_wk",
    "exercise_intensity",
    "annual_income",
    "weight",
)
LABEL = "is_diabetic"
ID_COL = "record_id"

# Derived feature: capped weekly hours times capped intensity.
EXERCISE_LEVEL = "exercise_level"
INTERACTION = ("hrs_exercise_wk", "exercise_intensity")

# Quartile category labels, lowest bin first, for the two binned features.
BINNED = {
    "weight": ("weight_category", ("Underweight", "Normal", "Overweight", "Obese")),
    "annual_income": ("income_category", ("Low", "Medium-Low", "Medium-High", "High")),
}

SCALED_FEATURES = RAW_FEATURES + (EXERCISE_LEVEL,)


def indicator_name(category_col: str, level: str) -> str:
    """Indicator column name: category column, underscore, level in lower case with - as _."""
    return f"{category_col}_{level.lower().replace('-', '_')}"


# Indicators keep every level but the first of each category, weight before income.
INDICATORS = tuple(
    indicator_name(cat, level)
    for cat, levels in (BINNED["weight"], BINNED["annual_income"])
    for level in levels[1:]
)

# The 12 network inputs in the fixed first-layer order.
MODEL_FEATURES = SCALED_FEATURES + INDICATORS

# Outlier rule: Tukey fences at 1.5 IQR, capping only above 1% outliers.
FENCE_K = 1.5
CAP_THRESHOLD_PCT = 1.0

# Train/test and fit/validation shares; the seed of every pseudo-random step.
TEST_SHARE = 0.2
FIT_SHARE = 0.8
SEED = 42

# Training defaults.
TRAIN_DEFAULTS = {
    "hidden_dims": [64, 32, 16],
    "dropout": 0.2,
    "activation": "relu",
    "batch_size": 64,
    "epochs": 100,
    "learning_rate": 0.001,
    "weight_decay": 1e-5,
    "patience": 10,
    "optimizer": "adam",
    "rng_init": 42,
}
ACTIVATIONS = ("relu", "leaky_relu", "elu", "tanh")
OPTIMIZERS = ("adam", "sgd", "rmsprop")

# Cell texts that mean "missing" in text exports.
NULL_TOKENS = ("NA", "N/A", "null", "NaN")

# Keywords whose presence in a lower-cased file name marks survey data.
FILE_KEYWORDS = ("diab", "glucose", "pima")
DATA_EXTENSIONS = (".csv", ".xlsx", ".parquet")

# Keywords that pick the label column by name.
LABEL_KEYWORDS = ("outcome", "target", "class", "diabetic")
