"""Registry mapping job names to job functions."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from loantide.plans import (
    book,
    borrowers,
    effects,
    forecast,
    intake,
    market,
    month_end,
    predictors,
    replay,
    watch_list,
)

_JOB_PARAMETERS = ["spark", "input_dir", "settings"]

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        intake,
        book,
        borrowers,
        watch_list,
        market,
        effects,
        predictors,
        forecast,
        month_end,
        replay,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and list(inspect.signature(function).parameters)[:3] == _JOB_PARAMETERS
}
