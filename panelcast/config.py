"""Named constants shared by the jobs: column names, rules and labels."""

# Required and optional county AQI header names, after trimming and lower-casing.
AQI_REQUIRED = ["state", "year", "median aqi", "days with aqi"]
AQI_OPTIONAL = ["pm2.5", "ozone", "co", "no2"]

# Spine columns: output name -> source column of the county AQI table,
# and the optional header name that must be present for the measure to count.
SPINE_MEASURES = [
    ("aqi_median", "median_aqi", None),
    ("aqi_days", "days_with_aqi", None),
    ("pm25", "pm25", "pm2.5"),
    ("o3", "ozone", "ozone"),
    ("co", "co", "co"),
    ("no2", "no2", "no2"),
]
SPINE_COLUMNS = ["state_fips", "state_abbr", "state", "year"] + [m[0] for m in SPINE_MEASURES]

# The sixteen monitor measures: each pollutant with each suffix, in this order.
POLLUTANTS = ["o3", "co", "so2", "no2"]
MEASURE_SUFFIXES = ["_mean", "_1st_max_value", "_1st_max_hour", "_aqi"]
READING_MEASURES = [p + s for p in POLLUTANTS for s in MEASURE_SUFFIXES]

# Exported row number of the readings, averaged into the panel under this name.
ROW_INDEX_FEATURE = "unnamed_0"

TARGETS = ["cardio_rate", "resp_rate"]

PANEL_COLUMNS = SPINE_COLUMNS + [ROW_INDEX_FEATURE] + READING_MEASURES + TARGETS
PANEL_KEYS = ["state_fips", "year"]
PANEL_LABELS = ["state_abbr", "state"]
PANEL_MEASURES = [c for c in PANEL_COLUMNS if c not in ("state_fips", "state_abbr", "state", "year")]

# Code given to a region name that the lookup does not know, and its abbreviation.
UNKNOWN_CODE = "00"
UNKNOWN_ABBR = "NA"

# Pollutant family rules: the first substring contained in the lower-cased
# column name wins; a name matching none keeps itself.
FAMILY_RULES = [
    ("o3", "O₃ (Ozone)"),
    ("no2", "NO₂ (Nitrogen Dioxide)"),
    ("so2", "SO₂ (Sulfur Dioxide)"),
    ("co", "CO (Carbon Monoxide)"),
]

# Substrings that select pollution drivers and health outcomes by column name.
DRIVER_SUBSTRINGS = ["o3", "no2", "so2", "co", "pm"]
OUTCOME_SUBSTRINGS = ["resp", "cardio"]

# Display names of the health targets.
OUTCOME_LABELS = {
    "resp_rate": "Respiratory Mortality",
    "cardio_rate": "Cardiovascular Mortality",
}

# Window geometry of the forecaster: input years and predicted years.
LOOKBACK = 8
HORIZON = 5

# Scenario factor and the scaling guard used when scoring new rows.
WHAT_IF_FACTOR = 1.10
SCALE_EPS = 1e-9

SEED = 42
