"""Execution context for one or more jobs: inputs, settings and saved stage results."""

import hashlib
import logging
from collections.abc import Callable, Collection
from concurrent.futures import Future
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from loantide.session import run_concurrently
from loantide.settings import DEFAULTS, Settings
from loantide.sources.filesystem import Location, new_checkpoint_location
from loantide.sources.inputs import input_version, find_raw_folder, read_input
from loantide.sources.raw_files import SUFFIXES, RawFiles, unpack_files
from loantide.sources.schemas import SCHEMAS
from loantide.sources.tables import PartitionProfile, Table

log = logging.getLogger(__name__)

T = TypeVar("T")

# Excluded from the stage fingerprint. Only per-variant stages read the variant settings; pass the rest as ``depends_on``.
_VARIANT_SETTINGS = (
    "indicator_source",
    "measure",
    "min_age",
    "base_month",
    "features",
    "lags",
    "forecaster_name",
)
_UNSTAMPED_SETTINGS = (
    *_VARIANT_SETTINGS,
    "output_dir",
    "forest",
    "forecaster_version",
    "scorecard",
    "alert_thresholds",
)


def digest(*values: object) -> str:
    """Return a short hash of the values for change detection."""
    return hashlib.sha256(repr(values).encode()).hexdigest()[:16]


class Run:
    """Run context that computes each stage at most once and reuses results saved in the output directory.

    Saving a stage also truncates its lineage, so executor loss never forces a downstream stage to recompute from
    the raw snapshots. A saved result is reused only if it completed with the same settings and inputs.

    Attributes:
        reused: Whether each requested stage reused its saved result.
        totals_by: Grouping columns for the shared totals, or ``None`` if each report runs its own narrower scan.
    """

    def __init__(
        self, spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
    ) -> None:
        self.spark = spark
        self.input_dir = input_dir
        self.settings = settings
        self.reused: dict[str, bool] = {}
        self.totals_by: tuple[str, ...] | None = None
        self._results: dict[str, Future] = {}

    @classmethod
    def one_pass(
        cls,
        spark: SparkSession,
        input_dir: str,
        settings: Settings,
        group_cols: tuple[str, ...] = (),
    ) -> "Run":
        """Create a run that aggregates the snapshots once by ``group_cols`` and shares the totals across loan reports."""
        run = cls(spark, input_dir, settings)
        run.totals_by = group_cols
        return run

    def read(self, table: str) -> DataFrame:
        """Read an input table and validate it against its declared schema."""
        return self.once(
            f"input {table}", lambda: read_input(self.spark, self.input_dir, table)
        )

    @property
    def output(self) -> Location:
        """The output root. Tables that persist across months, such as the forecast archive, are stored directly in it."""
        if self.settings.output_dir is not None:
            return Location(self.spark, self.settings.output_dir)
        return self.once("output folder", lambda: new_checkpoint_location(self.spark))

    @property
    def variant_output(self) -> Location:
        """The directory for effects, forecaster input and forecasts. Each model definition has its own."""
        if self.settings.definition == DEFAULTS.definition:
            return self.output
        return (
            self.output
            / "variants"
            / f"{self.settings.indicator_source}-{digest(self.settings.definition)}"
        )

    def month_folder(self, per_variant: bool = False) -> Location:
        """Return the results directory for the as-of month."""
        return (
            (self.variant_output if per_variant else self.output)
            / "runs"
            / f"{self.settings.as_of:%Y-%m}"
        )

    def stamp(self, input_tables: Collection[str], depends_on: object = None) -> str:
        """Return a fingerprint of the settings, the versions of ``input_tables``, and ``depends_on``.

        Some settings are excluded so that changing them doesn't force a recompute from the raw snapshots. A stage
        that depends on them must be stored in the variant directory or pass them as ``depends_on``.
        """
        settings = {
            name: value
            for name, value in vars(self.settings).items()
            if name not in _UNSTAMPED_SETTINGS
        }
        get_version = partial(input_version, self.spark, self.input_dir)
        versions = [
            self.once(f"version of {table}", partial(get_version, table))
            for table in input_tables
        ]
        return digest(settings, versions, depends_on)

    def stage(
        self,
        name: str,
        build: Callable[[], DataFrame],
        input_tables: Collection[str] | None = None,
        depends_on: object = None,
        partition_by: str | None = None,
        per_variant: bool = False,
        partitions: PartitionProfile = PartitionProfile.FEW,
    ) -> DataFrame:
        """Read stage ``name`` from storage, building and saving it first if it is missing or stale.

        Args:
            input_tables: Input tables the result depends on, directly or transitively. Defaults to the
                forecast inputs, which implies ``per_variant``.
            depends_on: Any other value that invalidates the result when it changes.
            partition_by: Column to partition the output by.
            per_variant: Whether the result depends on the indicator source, model settings or features.
            partitions: Size profile of the output partitions.
        """
        month_dir = self.month_folder(per_variant or input_tables is None)
        input_tables = (
            self.settings.forecast_inputs if input_tables is None else input_tables
        )

        def load_or_build() -> DataFrame:
            table = Table(month_dir / name, partition_by, partitions)
            fingerprint = self.stamp(input_tables, depends_on)
            self.reused[name] = table.stamp() == fingerprint
            if not self.reused[name]:
                table.replace(build(), fingerprint)
            log.info(
                "%s %s", "reused" if self.reused[name] else "saved", table.location.path
            )
            return table.read()

        return self.once(name, load_or_build)

    def has_stage(self, name: str, input_tables: Collection[str]) -> bool:
        """Return whether :meth:`stage` would find an up-to-date result shared by all variants."""
        return Table(self.month_folder() / name).stamp() == self.stamp(input_tables)

    def files(self, table: str) -> RawFiles:
        """Return an input table's raw files, first unpacking them into a directory if necessary."""
        if raw_dir := find_raw_folder(self.spark, self.input_dir, table):
            return RawFiles(raw_dir, suffix=SUFFIXES[table])
        raw_dir, name_col = (
            self.month_folder() / table / self.stamp([table]),
            SCHEMAS[table].names[0],
        )
        self.once(
            f"files of {table}",
            lambda: unpack_files(self.read(table), name_col, raw_dir),
        )
        return RawFiles(raw_dir, self.read(table).select(name_col))

    def together(self, *stages: Callable[["Run"], T]) -> list[T]:
        """Run stages concurrently. A stage that depends on another blocks until that result is ready."""
        return run_concurrently(self.spark, *(partial(stage, self) for stage in stages))

    def once(self, key: str, compute: Callable[[], T]) -> T:
        """Return the memoized value for ``key``. The first caller computes it while concurrent callers wait."""
        future = Future()
        if self._results.setdefault(key, future) is future:
            try:
                future.set_result(compute())
            except BaseException as error:
                future.set_exception(error)
        return self._results[key].result()
