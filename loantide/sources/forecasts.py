"""Forecast storage: a log of all runs, plus an archive per model definition with one forecast per run month.

A run's forecast and metadata are committed to the log atomically. Each archive is derived from the log and synced on
every read or write, so an interruption cannot leave a forecast without the record of its data cutoff.
"""

from collections.abc import Iterator, Mapping
from datetime import date
from itertools import takewhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loantide.errors import LoantideError
from loantide.sources.filesystem import Location
from loantide.sources.ledger import LedgerEntry, Ledger
from loantide.sources.models import Definition, ModelRegistry, ModelVersion
from loantide.sources.tables import PartitionProfile, Table

_RUN_COLUMNS = """
    folder string, run_no int, as_of date, last_close date, version int, reused boolean,
    base_month date, n_predictors int, n_train int, label_min double, label_max double
"""


class ForecastArchive:
    """A Parquet table, partitioned by run month, holding each month's latest forecast for one model definition."""

    def __init__(self, location: Location, log: Ledger, definition: Definition) -> None:
        self._table = Table(location, "as_of", PartitionProfile.FEW)
        self._log = log
        self._definition = definition

    def file(
        self,
        forecasts: DataFrame,
        last_closes: Mapping[date, date],
        model: ModelVersion,
        reused: bool,
    ) -> int:
        """Append a run to the log, overwrite the archive partitions for its months, and return the run number.

        Args:
            last_closes: The data cutoff (last closing month used) for each ``as_of`` month in ``forecasts``.
            reused: Whether the model was stored before the run began.
        """
        model.require(self._definition)
        for as_of, last_close in last_closes.items():
            self.require_replaceable(as_of, last_close)
        cutoffs = {
            as_of.isoformat(): last_close.isoformat()
            for as_of, last_close in last_closes.items()
        }
        meta = {
            "definition": dict(self._definition),
            "last_closes": cutoffs,
            "version": model.number,
            "reused": reused,
        }
        entry = self._log.append(lambda folder: Table(folder).replace(forecasts), meta)
        self._catch_up()
        return entry.number

    def last_close(self, as_of: date) -> date | None:
        """Return the data cutoff of the latest forecast for a run month, or ``None`` if there is no forecast."""
        cutoffs = (
            entry.record["last_closes"].get(as_of.isoformat()) for entry in self._runs()
        )
        return next(map(date.fromisoformat, filter(None, cutoffs)), None)

    def require_replaceable(self, as_of: date, last_close: date) -> None:
        """Raise if a run using data after ``as_of`` would overwrite a forecast made without look-ahead."""
        if (
            stored_cutoff := self.last_close(as_of)
        ) and stored_cutoff <= as_of < last_close:
            cutoff_month = f"{last_close:%Y-%m}"
            as_of_month = f"{as_of:%Y-%m}"
            raise LoantideError(
                f"closes up to {cutoff_month} may not replace the forecast made as of {as_of_month}"
            )

    def read(self) -> DataFrame:
        self._catch_up()
        return self._table.read()

    def _runs(self) -> Iterator[LedgerEntry]:
        return (
            entry
            for entry in self._log.newest_first()
            if entry.record["definition"] == self._definition
        )

    def _catch_up(self) -> None:
        """Apply pending log entries to the table, whose stamp is the number of the last fully applied run."""
        last_applied = int(self._table.stamp() or 0)
        for entry in reversed(
            list(takewhile(lambda entry: entry.number > last_applied, self._runs()))
        ):
            self._table.replace_partitions(
                Table(entry.folder).read(), str(entry.number)
            )


def read_run_history(log: Ledger, registry: ModelRegistry) -> DataFrame:
    """Return one row per run and run month, including superseded forecasts.

    Each row contains the model details, the data cutoff and the prediction at the longest horizon.
    """
    spark = log.location.spark
    entries = list(log.newest_first())
    rows = []
    for run_no, record, _ in entries:
        model = registry.version(record["version"])
        base_month = date.fromisoformat(model.definition["base_month"])
        model_info = model.number, record["reused"], base_month, len(model.predictors)
        training_stats = [
            model.training[name] for name in ("n_train", "label_min", "label_max")
        ]
        for months in record["last_closes"].items():
            rows.append(
                (
                    record["folder"],
                    run_no,
                    *map(date.fromisoformat, months),
                    *model_info,
                    *training_stats,
                )
            )
    reader = spark.read.schema("as_of date, month date, series string, value double")
    horizon_df = (
        reader.parquet(*(entry.folder.path for entry in entries))
        .filter("series = 'pred'")
        .groupBy(
            F.element_at(F.split("_metadata.file_path", "/"), -2).alias("folder"),
            "as_of",
        )
        .agg(
            F.max("month").alias("forecast_month"),
            F.max_by("value", "month").alias("pred"),
        )
    )
    history_df = (
        spark.createDataFrame(rows, _RUN_COLUMNS)
        .join(horizon_df, ["folder", "as_of"], "left")
        .drop("folder")
    )
    return history_df.select("run_no", *history_df.drop("run_no").columns).orderBy(
        "run_no", "as_of"
    )
