"""User-configurable settings for a pipeline run."""

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field, fields, is_dataclass
from datetime import date, datetime
from typing import Any

from loantide.functions.months import shift_month
from loantide.operators.alerts import ALERT_THRESHOLDS
from loantide.operators.apc.cells import EXPOSURE_BY_MEASURE, MIN_AGE
from loantide.operators.features import FEATURES, Feature
from loantide.operators.forest import ForestSettings
from loantide.operators.grading import (
    LATENT_DEFAULT_DAYS,
    MULTI_DEBT_LOANS,
    NEW_LOAN_TASK,
)
from loantide.operators.populations import Population
from loantide.operators.scorecard import ScorecardSettings
from loantide.operators.segments import LOW_GRADES

# Maps the download codes for expected inflation, card-loan delinquency and the leading index to column names.
MACRO_SERIES = {"FMB": "inflation_exp", "MO3AC": "card_dq", "I16E": "leading_index"}

# The input tables that can supply the indicators: decoded records, or the raw downloads.
INDICATOR_SOURCES = ("macro_indicators", "indicator_files")

# Settings that do not affect the forecaster's label or predictors. All others are part of the model definition.
_NON_DEFINITION_SETTINGS = (
    "as_of",
    "output_dir",
    "refresh_since",
    "slope_months",
    "slope_confidence",
    "alert_thresholds",
    "forest",
    "forecaster_version",
    "scorecard",
    "state_partitions",
    "series_groups",
)


def to_json_compatible(values: Mapping[str, Any]) -> dict[str, Any]:
    """Round-trip settings through JSON so that stored and current values can be compared."""

    def serialize(value: Any) -> Any:
        if isinstance(value, date):
            return value.isoformat()
        return (
            asdict(value)
            if is_dataclass(value)
            else dict(value) if isinstance(value, Mapping) else sorted(value)
        )

    return json.loads(json.dumps(values, default=serialize, sort_keys=True))


@dataclass(frozen=True)
class Settings:
    """Configuration for a pipeline run. Every date must be the first day of a month.

    Attributes:
        as_of: The last fully closed month.
        output_dir: The directory where results are saved and read by later runs. If unset, the run starts from
            scratch in a new directory under ``spark.checkpoint.dir``.
        cube_subclasses: The products included in the vintage cube.
        unsecured_classes: The products included in roll rates and risk segments.
        first_cohort: Loans originated before this month are excluded from the cube and the roll rates.
        cube_from, roll_rates_from, bureau_from: The first closing month of each report.
        refresh_since: A cube refresh or replay treats rows loaded at or after this timestamp as new.
        new_loan_task: The application task type whose credit check determines a loan's initial grade.
        multi_debt_loans, latent_default_days: The open-loan and days-past-due thresholds for these two flags.
        low_grades: The grades that count towards the low-grade share.
        indicator_source: Which of ``INDICATOR_SOURCES`` to read. The other need not exist.
        macro_series: Column names of the forecaster's macro series, keyed by download code.
        housing_series: The region whose housing index the forecaster uses.
        housing_first_line: The month corresponding to the first line of a housing file.
        housing_from: Housing values before this month are dropped.
        measure: The cube's delinquency measure used as the model's response variable.
        min_age: Loans with fewer months on book are excluded from the model.
        slope_months, slope_confidence: The window size and confidence level of the trend test.
        base_month: The month in which the period effect is normalized to 1 and the market-risk index to 100.
        model_from: The first month used for labelling, training and reporting.
        features: The smoothed series available to the forecaster as features.
        lags: Predictor lags in months. The shortest lag is the forecast horizon.
        alert_thresholds: The index values at which the alert levels begin.
        forecaster_name: Distinguishes a redeveloped forecaster from the standard one, even if all other settings match.
        forecaster_version: Pins scoring to this model version instead of the latest one with this ``definition``.
        state_partitions: The number of state store partitions for a streaming report's running totals, which grow
            with months and portfolios. Fixed when the report is first started.
        series_groups: The number of partitions in the live indicator table. A download rewrites the partitions
            that contain its series.
    """

    as_of: date = date(2020, 2, 1)
    output_dir: str | None = None

    cube_subclasses: tuple[str, ...] = ("11", "12")
    unsecured_classes: tuple[str, ...] = ("신용",)
    first_cohort: date = date(2006, 1, 1)
    cube_from: date = date(2007, 1, 1)
    roll_rates_from: date = date(2006, 1, 1)
    bureau_from: date = date(2017, 3, 1)
    refresh_since: datetime = datetime(2019, 7, 1)

    new_loan_task: str = NEW_LOAN_TASK
    multi_debt_loans: int = MULTI_DEBT_LOANS
    latent_default_days: int = LATENT_DEFAULT_DAYS
    low_grades: tuple[int, ...] = LOW_GRADES

    indicator_source: str = "macro_indicators"
    macro_series: Mapping[str, str] = field(default_factory=MACRO_SERIES.copy)
    housing_series: str = "national"
    housing_first_line: date = date(1986, 1, 1)
    housing_from: date = date(2005, 1, 1)

    measure: str = "dq2_n"
    min_age: int = MIN_AGE
    slope_months: int = 6
    slope_confidence: float = 0.90
    base_month: date = date(2008, 1, 1)
    model_from: date = date(2008, 1, 1)
    features: tuple[Feature, ...] = FEATURES
    lags: tuple[int, ...] = (6, 7, 8, 9)
    alert_thresholds: tuple[float, ...] = ALERT_THRESHOLDS
    forest: ForestSettings = ForestSettings()
    forecaster_name: str = "standard"
    forecaster_version: int | None = None
    scorecard: ScorecardSettings = ScorecardSettings()

    state_partitions: int = 4
    series_groups: int = 16

    def __post_init__(self) -> None:
        for name in (setting.name for setting in fields(self) if setting.type is date):
            value = getattr(self, name)
            if not isinstance(value, date) or value.day != 1:
                raise ValueError(
                    f"{name} must be the first day of a month, not {value!r}"
                )
        for name, allowed in (
            ("indicator_source", INDICATOR_SOURCES),
            ("measure", EXPOSURE_BY_MEASURE),
        ):
            if getattr(self, name) not in allowed:
                raise ValueError(f"{name} must be one of: {', '.join(allowed)}")
        if self.slope_months < 3 or not 0 < self.slope_confidence < 1:
            raise ValueError(
                "a slope needs at least three months and a confidence between 0 and 1"
            )
        if len({feature.name for feature in self.features}) < len(self.features):
            raise ValueError("two features have the same name")

    @classmethod
    def from_mapping(cls, values: Mapping[str, Any]) -> "Settings":
        """Build settings from parsed TOML, using defaults for missing keys.

        ``forest`` and ``scorecard`` are TOML tables. The ``features`` tables replace the default features, and
        the ``more_features`` tables are appended to the feature list.
        """
        kwargs = {
            name: tuple(value) if isinstance(value, list) else value
            for name, value in values.items()
        }
        base, extra = (
            tuple(Feature(**spec) for spec in kwargs.pop(key, ()))
            for key in ("features", "more_features")
        )
        forest = ForestSettings(**kwargs.pop("forest", {}))
        scorecard = ScorecardSettings(**kwargs.pop("scorecard", {}))
        return cls(
            **kwargs,
            forest=forest,
            scorecard=scorecard,
            features=(base or FEATURES) + extra,
        )

    @property
    def forecast_inputs(self) -> tuple[str, ...]:
        """The input tables read by a month-end run."""
        loan_tables = (
            "loan_snapshot",
            "bureau_records",
            "applications",
            "credit_info",
            "segment_history",
        )
        return (*loan_tables, self.indicator_source, "housing_files")

    @property
    def definition(self) -> dict[str, Any]:
        """The settings that must match for a saved forecaster and its forecasts to be compatible with a run."""
        return to_json_compatible(
            {
                name: value
                for name, value in vars(self).items()
                if name not in _NON_DEFINITION_SETTINGS
            }
        )

    @property
    def horizon(self) -> int:
        """The forecast horizon in months."""
        return min(self.lags)

    @property
    def last_forecast_month(self) -> date:
        return shift_month(self.as_of, self.horizon)

    @property
    def vintage_population(self) -> Population:
        """The loan population for the vintage cube."""
        return Population(
            self.cube_from,
            first_cohort=self.first_cohort,
            subclasses=self.cube_subclasses,
            with_written_off=True,
        )

    @property
    def unsecured_population(self) -> Population:
        """All unsecured loans with an outstanding balance, up to the as-of month."""
        return Population(last_month=self.as_of, classes=self.unsecured_classes)

    @property
    def roll_rate_population(self) -> Population:
        """The loan population for roll rates."""
        return Population(
            self.roll_rates_from, self.as_of, self.first_cohort, self.unsecured_classes
        )

    @property
    def segment_population(self) -> Population:
        """The loan population for risk segments."""
        return Population(self.bureau_from, self.as_of, classes=self.unsecured_classes)

    @property
    def populations(self) -> dict[str, Population]:
        """The populations of the three loan reports, keyed by the name of their membership flag column."""
        return {
            "in_cube": self.vintage_population,
            "in_roll_rates": self.roll_rate_population,
            "in_segments": self.segment_population,
        }


DEFAULTS = Settings()
