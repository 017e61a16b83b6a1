"""Jobs for external market data: housing indices and macroeconomic indicators."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loantide.operators import indicators, series, trends
from loantide.plans.intake import saved_downloads, saved_indicator_lines
from loantide.plans.run import Run
from loantide.settings import DEFAULTS, Settings
from loantide.sources.housing import assign_months_by_position, read_positional_series

_AREA = ("series_name",)
_HOUSING_FILES = ("housing_files",)


def saved_housing_index(run: Run) -> DataFrame:
    """Load or build the monthly housing index for all areas."""

    def build() -> DataFrame:
        housing_df = read_positional_series(
            run.files("housing_files"), "housing_index", run.settings.housing_first_line
        )
        return housing_df.filter(F.col("month") >= run.settings.housing_from)

    return run.stage("housing_index_load", build, _HOUSING_FILES)


def saved_housing_series(run: Run) -> DataFrame:
    """Return the index for the forecaster's area, from the all-areas stage if saved, or else by parsing only its file."""
    is_target_area = F.col("series_name") == run.settings.housing_series
    if run.has_stage("housing_index_load", _HOUSING_FILES):
        return saved_housing_index(run).filter(is_target_area)
    return run.stage(
        "housing_series",
        lambda: read_housing_index(run).filter(is_target_area),
        _HOUSING_FILES,
    )


def read_housing_index(run: Run) -> DataFrame:
    """Read the monthly housing index for all areas directly from the input."""
    housing_df = assign_months_by_position(
        run.read("housing_files"), "housing_index", run.settings.housing_first_line
    )
    return housing_df.filter(F.col("month") >= run.settings.housing_from)


def read_indicator_records(run: Run) -> DataFrame:
    """Read the indicators as text records from the configured source."""
    return (
        saved_downloads(run)
        if run.settings.indicator_source == "indicator_files"
        else run.read("macro_indicators")
    )


def saved_macro_table(run: Run) -> DataFrame:
    """Load or build the forecaster's macro table, with one column per series."""

    def build() -> DataFrame:
        return indicators.pivot_indicators(
            read_indicator_records(run), run.settings.macro_series
        )

    return run.stage(
        "macro_indicator_table",
        build,
        [run.settings.indicator_source],
        per_variant=True,
    )


def build_filled_indicators(run: Run, last_month: date) -> DataFrame:
    """Forward-fill each indicator through ``last_month``, using the values known in the as-of month."""
    observations_df = indicators.aggregate_observations(
        read_indicator_records(run), run.settings.as_of
    )
    return indicators.fill_calendar(observations_df, last_month)


def housing_index_load(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Read the headerless housing files, assign months by line position and save the monthly series."""
    return saved_housing_index(Run(spark, input_dir, settings))


def housing_trend_ratios(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute trailing 3-, 6- and 12-month moving averages and their ratios for each area's housing index."""
    moving_averages = [
        series.moving_average("housing_index", months, _AREA).alias(f"ma{months}")
        for months in (3, 6, 12)
    ]
    return (
        read_housing_index(Run(spark, input_dir, settings))
        .select(*_AREA, "month", *moving_averages)
        .withColumns(
            {
                "ratio_3_6": F.try_divide("ma3", "ma6"),
                "ratio_6_12": F.try_divide("ma6", "ma12"),
            }
        )
    )


def housing_trend_labels(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Label each area's housing index as rising, flat or falling for every month that has a value."""
    slopes_df = trends.add_rolling_slope(
        read_housing_index(Run(spark, input_dir, settings)), "housing_index", _AREA
    )
    return trends.add_trend_labels(slopes_df).select(
        *_AREA, "month", *trends.TREND_COLUMNS
    )


def macro_indicator_table(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Pivot the forecaster's macro series to one row per month, forward-fill gaps and save the result."""
    return saved_macro_table(Run(spark, input_dir, settings))


def indicator_forward_fill(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forward-fill each downloaded indicator over a continuous monthly calendar through the as-of month."""
    return build_filled_indicators(Run(spark, input_dir, settings), settings.as_of)


def indicator_staleness(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report each indicator's staleness, gaps and revisions before forward filling masks them."""
    observations_df = indicators.aggregate_observations(
        read_indicator_records(Run(spark, input_dir, settings)), settings.as_of
    )
    return indicators.compute_staleness(observations_df, settings.as_of)


def indicator_lag_features(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build smoothed, lagged features for each candidate indicator through the last forecast month."""
    # Every lag is at least the forecast horizon, so values filled past the as-of month never reach the output.
    filled_df = build_filled_indicators(
        Run(spark, input_dir, settings), settings.last_forecast_month
    )
    return indicators.build_candidate_features(filled_df, settings.lags).filter(
        F.col("month") >= settings.model_from
    )


def raw_file_reconciliation(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile each delivered indicator and housing file with its stored rows to catch files that were not loaded.

    ``status`` is ``loaded``, ``nothing usable`` or ``marker``. ``n_unusable`` counts quarantined lines for an
    indicator file, and months with a null index for a housing file.
    """
    run = Run(spark, input_dir, settings)
    lines_df, housing_df = run.together(saved_indicator_lines, saved_housing_index)

    def reconcile(
        table: str, stored_df: DataFrame, file_col: str, is_usable: str
    ) -> DataFrame:
        count_exprs = F.expr(f"count_if({is_usable}) AS n_usable"), F.expr(
            f"count_if(NOT ({is_usable})) AS n_unusable"
        )
        counts_df = stored_df.groupBy(F.col(file_col).alias("file_name")).agg(
            *count_exprs
        )
        files_df = (
            run.files(table).listing().join(counts_df, "file_name", "left").fillna(0)
        )
        status = "CASE WHEN is_marker THEN 'marker' WHEN n_usable > 0 THEN 'loaded' ELSE 'nothing usable' END AS status"
        return files_df.selectExpr(
            f"'{table}' AS table_name",
            "file_name",
            "size",
            status,
            "n_usable",
            "n_unusable",
        )

    downloads_df = reconcile(
        "indicator_files", lines_df, "file_name", "outcome = 'accepted'"
    )
    return downloads_df.union(
        reconcile(
            "housing_files", housing_df, "series_name", "housing_index IS NOT NULL"
        )
    )
