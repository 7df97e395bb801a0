"""The on-board diagnostics (OBD) schema: the columns that loggers write and their cleaning rules."""

from __future__ import annotations

from faultline.functions.means import MeanPolicy
from faultline.spec import CleaningSpec

LABEL = "trouble_codes"
NO_FAULT = "NIL"
FUEL_TRIM = "short_term_fuel_trim_bank"

# Composite key of a vehicle-minute. Loggers do not record the day of the month.
KEYS = (
    "car_mark",
    "car_model",
    "car_year",
    "vehicle_id",
    "obs_min",
    "obs_hour",
    "obs_weekday",
    "obs_month",
    "obs_year",
)

# Rounding policy for each sensor, applied when imputing missing values with the vehicle-minute mean.
MEAN_POLICIES = {
    "engine_power": MeanPolicy.ONE_DECIMAL,
    "barometric_pressure_kpa": MeanPolicy.TRUNCATED,
    "engine_coolant_temp": MeanPolicy.TRUNCATED,
    "fuel_level": MeanPolicy.ONE_DECIMAL,
    "engine_load": MeanPolicy.ONE_DECIMAL,
    "ambient_air_temp": MeanPolicy.TRUNCATED,
    "engine_rpm": MeanPolicy.TRUNCATED,
    "intake_manifold_pressure": MeanPolicy.TRUNCATED,
    "maf": MeanPolicy.TWO_DECIMALS,
    "long_term_fuel_trim_bank_2": MeanPolicy.TWO_DECIMALS_THEN_TRUNCATED,
    "air_intake_temp": MeanPolicy.TRUNCATED,
    "fuel_pressure": MeanPolicy.UNROUNDED,
    "speed": MeanPolicy.TRUNCATED,
    "short_term_fuel_trim_bank_2": MeanPolicy.TWO_DECIMALS,
    "short_term_fuel_trim_bank_1": MeanPolicy.TWO_DECIMALS,
    "engine_runtime": MeanPolicy.UNROUNDED,
    "throttle_pos": MeanPolicy.TRUNCATED,
    "timing_advance": MeanPolicy.TWO_DECIMALS,
    "equiv_ratio": MeanPolicy.TWO_DECIMALS,
}
MEASURES = tuple(MEAN_POLICIES)

# Sensors whose raw values include a percent sign.
PERCENT_MEASURES = (
    "fuel_level",
    "engine_load",
    "short_term_fuel_trim_bank_2",
    "short_term_fuel_trim_bank_1",
    "throttle_pos",
    "timing_advance",
    "equiv_ratio",
)

# Model input columns, in feature vector order.
FEATURES = (
    "engine_power",
    "engine_coolant_temp",
    "engine_load",
    "engine_rpm",
    "air_intake_temp",
    "speed",
    "throttle_pos",
    "timing_advance",
    FUEL_TRIM,
)
INTEGER_FEATURES = (
    "engine_coolant_temp",
    "engine_rpm",
    "air_intake_temp",
    "speed",
    FUEL_TRIM,
)
FRACTION_FEATURES = ("engine_load", "throttle_pos", "timing_advance")

RAW_TEXT_COLUMNS = (
    *KEYS,
    *MEASURES,
    LABEL,
    "epoch_ms",
    "dtc_number",
    "is_automatic",
    "fuel_type",
)

VEHICLE_SPEC = CleaningSpec(
    id_col="row_id",
    label=LABEL,
    default_label=NO_FAULT,
    keys=KEYS,
    policies=MEAN_POLICIES,
    features=FEATURES,
    percent=PERCENT_MEASURES,
    merges={FUEL_TRIM: ("short_term_fuel_trim_bank_1", "short_term_fuel_trim_bank_2")},
    required=("engine_rpm", "engine_power", FUEL_TRIM, "obs_year"),
    whole_features=INTEGER_FEATURES,
    fraction_features=FRACTION_FEATURES,
)

# CSV headers that differ from the uppercased column name.
_IRREGULAR_HEADERS = {
    "car_mark": "MARK",
    "car_model": "MODEL",
    "obs_min": "MIN",
    "obs_hour": "HOURS",
    "obs_weekday": "DAYS_OF_WEEK",
    "obs_month": "MONTHS",
    "obs_year": "YEAR",
    "barometric_pressure_kpa": "BAROMETRIC_PRESSURE(KPA)",
    "long_term_fuel_trim_bank_2": "LONG TERM FUEL TRIM BANK 2",
    "short_term_fuel_trim_bank_2": "SHORT TERM FUEL TRIM BANK 2",
    "short_term_fuel_trim_bank_1": "SHORT TERM FUEL TRIM BANK 1",
}
CSV_HEADERS = {
    name: _IRREGULAR_HEADERS.get(name, name.upper())
    for name in VEHICLE_SPEC.needed_columns
}
