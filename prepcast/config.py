"""Business rules and defaults shared by all jobs."""

SEED = 42

# Fraction of cleaned orders assigned to each split.
TRAIN_FRACTION = 0.70
VAL_FRACTION = 0.15
TEST_FRACTION = 0.15

# Valid preparation time range: one minute to two hours, inclusive.
MIN_PREP_SECONDS = 60.0
MAX_PREP_SECONDS = 7200.0

# A production model's mean absolute error must stay below this threshold.
TARGET_MAE_SECONDS = 180.0

# Number of items to one-hot encode, and TF-IDF vocabulary limits.
TOP_ITEMS = 50
MAX_TERMS = 150
MIN_DOC_COUNT = 2
MAX_DOC_FRACTION = 0.95

# Rush, lunch and dinner hours, in local time.
RUSH_HOURS = (11, 12, 13, 17, 18, 19, 20)
LUNCH_HOURS = (11, 12, 13, 14)
DINNER_HOURS = (17, 18, 19, 20, 21)

# Item name keywords that each get an indicator and a count feature.
KEYWORDS = ("wings", "chicken", "vegan")

# Number of time-series cross-validation folds and search trials for hyperparameter tuning.
N_FOLDS = 5
N_SEARCH_TRIALS = 20
