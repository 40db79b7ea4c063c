"""Constants for the ratings dataset: splits, rating scale, day range and sort orders."""

# Values of the `idx` column. Qual ratings are withheld: they are what a submission predicts.
TRAIN, VAL, HIDDEN, PROBE, QUAL = 1, 2, 3, 4, 5
SPLIT_NAMES = {
    TRAIN: "train",
    VAL: "val",
    HIDDEN: "hidden",
    PROBE: "probe",
    QUAL: "qual",
}
LEARNING_SPLITS = (TRAIN, VAL, HIDDEN)
RATED_SPLITS = (TRAIN, VAL, HIDDEN, PROBE)
TARGET_SPLITS = (PROBE, QUAL)

MIN_RATING, MAX_RATING = 1, 5

# The two dimensions of the rating matrix.
SIDES = ("user", "movie")
OTHER_SIDE = {"user": "movie", "movie": "user"}

# Days are numbered from the start of the dataset; they are not calendar dates.
FIRST_DAY, LAST_DAY = 1, 2243
N_BINS = 30
DRIFT_EXPONENT = 0.4

# Files without key columns are sorted by movie ("mu") or user ("um") first; `row_id` breaks ties.
ROW_ORDERS = {
    "mu": ("movie_id", "user_id", "row_id"),
    "um": ("user_id", "movie_id", "row_id"),
}

# Column names for CSV files with a header row.
CSV_TITLES = {
    "user_id": "User Number",
    "movie_id": "Movie Number",
    "day_no": "Date Number",
    "rating": "Rating",
}
CSV_BIN_TITLE = "bin"
